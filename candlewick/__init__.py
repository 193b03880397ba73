"""candlewick: an equity-market data pipeline on Spark. Landed feeds of market hours,
listed companies, daily candles and news become master tables, a warehouse of
dimensions and facts, and reports; see candlewick.queries for every named query."""
