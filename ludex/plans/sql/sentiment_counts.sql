SELECT sentiment_analysis, count(*) AS n FROM scored GROUP BY sentiment_analysis
