"""Run one job from the command line: ``python -m ludex <job> <raw-folder> [rows]``.

Prints up to ``rows`` result rows (default 20).  ``python -m ludex list`` names the jobs.
"""

from __future__ import annotations

import inspect
import sys

from ludex import jobs
from ludex.session import local_session


def job_names() -> list[str]:
    """Names of the runnable jobs."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    )


def main(argv: list[str]) -> int:
    """Command-line entry point."""
    if not argv or argv[0] == "list":
        print("\n".join(job_names()))
        return 0
    if len(argv) < 2 or argv[0] not in job_names():
        print(__doc__.strip(), file=sys.stderr)
        return 2
    spark = local_session()
    getattr(jobs, argv[0])(spark, argv[1]).show(int(argv[2]) if len(argv) > 2 else 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
