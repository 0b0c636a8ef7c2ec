SELECT DISTINCT * FROM latest_library
