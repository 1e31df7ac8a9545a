"""Click outputs for external stores, computed as replay-safe tables.

Stores that overwrite by key keep the last row to arrive for each key,
whatever its event time, so the jobs below compute exactly that table; a
writer (see :mod:`tidepool.sinks.writers`) then sends it with a client the
caller supplies.  Writing the same table twice leaves a store unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.render import delimited
from tidepool.plans.clicks import ARRIVAL, clicks
from tidepool.sinks import latest
from tidepool.sources.tables import read_table

_LAST_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY arrival_ms DESC, seq DESC) AS rn
           FROM click_stream WHERE user_name IS NOT NULL {extra}),
l AS (SELECT * FROM r WHERE rn = 1)
"""


def latest_url_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of the hash ``clicks``: each user's last URL by arrival."""
    return latest.hash_entries(clicks(spark, folder), "user_name", "url", ARRIVAL)


LATEST_URL_HASH_SQL = _LAST_SQL.format(extra="AND url IS NOT NULL") + \
    "SELECT 'clicks' AS hash, user_name AS field, url AS value FROM l"


def latest_click_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON document per user in the index ``clicks``, holding the user's last click."""
    return latest.documents(clicks(spark, folder), "user_name",
                            {"user": "user_name", "url": "url", "timestamp": "ts_ms"}, ARRIVAL)


LATEST_CLICK_DOCUMENTS_SQL = _LAST_SQL.format(extra="") + """
SELECT 'clicks' AS index, user_name AS id,
       CAST(json_object('user', user_name, 'url', url, 'timestamp', ts_ms) AS VARCHAR) AS document FROM l
"""


def latest_click_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's last click as cells user, url and timestamp of family ``f1`` under the user's row key."""
    c = clicks(spark, folder).select("user_name", "url", "ts_ms", *ARRIVAL)
    return latest.cells(c, "user_name", ARRIVAL, "f1", {
        "user": latest.utf8(F.col("user_name")),
        "url": latest.utf8(F.col("url")),
        "timestamp": latest.big_endian_long(F.col("ts_ms")),
    })


LATEST_CLICK_CELLS_SQL = _LAST_SQL.format(extra="") + """
SELECT encode(user_name) AS row_key, 'f1' AS family, q.qualifier,
       CASE q.qualifier WHEN 'user' THEN encode(user_name) WHEN 'url' THEN encode(url)
            ELSE unhex(lpad(hex(ts_ms), 16, '0')) END AS value
FROM l, (VALUES ('user'), ('url'), ('timestamp')) q(qualifier)
"""


def url_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The key-value store after merging each clicking user's newest URL into hash ``clicks``."""
    store = read_table(spark, folder, "url_store")
    updates = latest.hash_entries(clicks(spark, folder), "user_name", "url", ARRIVAL)
    return latest.upsert(store, updates, ["hash", "field"])


URL_STORE_UPSERT_SQL = _LAST_SQL.format(extra="AND url IS NOT NULL") + """,
n AS (SELECT 'clicks' AS hash, user_name AS field, url AS value FROM l)
SELECT hash, field, value FROM url_store s
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.hash = s.hash AND n.field = s.field)
UNION ALL SELECT hash, field, value FROM n
"""


def url_store_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Only the entries a writer must send: new users and users whose URL changed."""
    store = read_table(spark, folder, "url_store")
    updates = latest.hash_entries(clicks(spark, folder), "user_name", "url", ARRIVAL)
    return latest.changed_entries(store, updates, ["hash", "field"], "value")


URL_STORE_CHANGES_SQL = _LAST_SQL.format(extra="AND url IS NOT NULL") + """
SELECT 'clicks' AS hash, user_name AS field, url AS value FROM l
WHERE NOT EXISTS (SELECT 1 FROM url_store s WHERE s.hash = 'clicks' AND s.field = l.user_name AND s.value = l.url)
"""


def jdbc_click_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows appended to ``clicks(username, url, create_time)``: one per click, duplicates kept."""
    return clicks(spark, folder).select(F.col("user_name").alias("username"), "url",
                                        F.col("ts_ms").alias("create_time"))


JDBC_CLICK_ROWS_SQL = "SELECT user_name AS username, url, ts_ms AS create_time FROM click_stream"


def click_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each click as ``user_name|url|ts_ms`` with nulls written as ``null``."""
    return clicks(spark, folder).select(delimited("user_name", "url", "ts_ms").alias("line"))


CLICK_LINES_SQL = """
SELECT coalesce(user_name, 'null') || '|' || coalesce(url, 'null') || '|' || coalesce(CAST(ts_ms AS VARCHAR), 'null')
       AS line FROM click_stream
"""
