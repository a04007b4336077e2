"""Ad hoc SQL queries over the stored tables."""

from pyspark.sql import DataFrame

from editlens.sources.datasets import StoredTables

# Example query: row counts per table and load date, with the percentage of edits made by bots.
DAILY_LOAD_COUNTS = """
WITH loaded AS (
    SELECT ingested_at, 'human' AS route FROM wiki_edits
    UNION ALL SELECT ingested_at, 'bot' FROM wiki_bot_edits
    UNION ALL SELECT ingested_at, 'dlq' FROM wiki_dlq
), daily AS (
    SELECT CAST(ingested_at AS DATE) AS load_date,
           count_if(route = 'human') AS human_rows,
           count_if(route = 'bot') AS bot_rows,
           count_if(route = 'dlq') AS dlq_rows
    FROM loaded
    GROUP BY load_date
)
SELECT *, try_divide(100D * bot_rows, human_rows + bot_rows) AS bot_pct FROM daily
"""


def run_sql(tables: StoredTables, statement: str, **parameters: object) -> DataFrame:
    """Run a Spark SQL statement against ``wiki_edits``, ``wiki_bot_edits`` or ``wiki_dlq``.

    Keyword arguments bind to ``:name`` parameters. The temp views remain registered in the session.
    """
    for name, df in tables.by_name().items():
        df.createOrReplaceTempView(name)
    return tables.edits.sparkSession.sql(statement, args=parameters)
