"""tidemark: a Spark-native market-data lakehouse.

Raw daily bar files, company profile snapshots and trade ticks are landed,
cleaned into Silver tables, versioned (type 2 company dimension), turned into
Gold indicator tables (returns, volatility, volume averages, RSI, sector
analytics), and verified with data-quality checks and reconciliation.

Every operator is a pure ``DataFrame -> DataFrame`` function; parameters such
as window lengths, thresholds and the run clock are arguments.  Only modules
in ``tidemark.sources`` touch storage paths.
"""

__all__ = ["session"]
