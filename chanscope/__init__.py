"""chanscope: channel analytics for a mobile-game operator, written for Spark.

The package turns raw operator tables (channels, players, payments, logins,
game characters and the inputs of a few side jobs) into monthly report tables,
risk signals, per-player device profiles, data-quality verdicts and typed
ingests.  Every job is a DataFrame plan: no loops over channels, players or
months, and nothing but small scalars reaches the Spark driver.

Layout:
    sources    typed table reads, API-body decoders, report sinks (upsert)
    functions  column expressions: month windows, money, lenient parsing
    operators  reusable DataFrame -> DataFrame building blocks
    quality    rule-based table validation
    streaming  Structured Streaming jobs
    plans      the jobs themselves, one function per report or query
"""

__version__ = "0.1.0"
