"""Jobs over the login-attempt feed: failed-login bursts and what follows them.

A row fails when its status equals 'fail' ignoring case.  Each user's rows
of every status are ordered by ``(ts_ms, seq)``; a burst is three adjacent
failures with less than 10 s between the first and the third.  Rows sharing
a seq count once; nothing is dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.components import connected_components
from tidemark.functions.reuse import reuse
from tidemark.functions.scan import running_scan
from tidemark.functions.timecols import epoch_ms
from tidemark.operators.sequences import strict_sequence
from tidemark.sources.tables import read_feed


def failed_login_burst(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three adjacent failed logins of a user within 10 s, with the three
    addresses; overlapping matches allowed."""
    df = read_feed(spark, base_dir, "login_attempts").where(F.col("ts").isNotNull() & F.col("user_name").isNotNull())
    df = df.withColumn("ts_ms", epoch_ms("ts")).select("user_name", "status", "ip", "ts_ms", "seq")
    fail = F.lower(F.col("status")) == F.lit("fail")
    m = strict_sequence(
        df, "user_name", F.coalesce(fail, F.lit(False)), 3, 10_000, carry=["ip"], distinct_on=["seq"]
    )
    return m.select(
        "user_name",
        F.col("s1_seq").alias("first_seq"),
        F.col("s1_ip").alias("first_ip"),
        F.col("s2_ip").alias("second_ip"),
        F.col("s3_ip").alias("third_ip"),
        F.col("s1_ts_ms").alias("first_ms"),
        F.col("s3_ts_ms").alias("third_ms"),
    )


FAILED_LOGIN_BURST_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) user_name, ip, floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms, seq,
                  coalesce(lower(status) = 'fail', false) AS f
             FROM login_attempts WHERE ts IS NOT NULL),
     o AS (SELECT *,
             lead(f, 1) OVER w AS f2, lead(f, 2) OVER w AS f3,
             lead(ip, 1) OVER w AS ip2, lead(ip, 2) OVER w AS ip3,
             lead(ts_ms, 2) OVER w AS t3
           FROM r WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq))
SELECT user_name, seq AS first_seq, ip AS first_ip, ip2 AS second_ip, ip3 AS third_ip,
       ts_ms AS first_ms, t3 AS third_ms
  FROM o WHERE f AND f2 AND f3 AND t3 - ts_ms < 10000
"""


def login_burst_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user with bursts: matches, distinct addresses involved, span."""
    m = reuse(failed_login_burst(spark, base_dir))
    ips = F.array_compact(F.array("first_ip", "second_ip", "third_ip"))
    per_ip = m.select("user_name", F.explode(ips).alias("ip")).groupBy("user_name").agg(
        F.count_distinct("ip").alias("distinct_ips")
    )
    base = m.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("matches"), F.min("first_ms").alias("first_ms"), F.max("third_ms").alias("last_ms")
    )
    return base.join(per_ip, "user_name", "left").select(
        "user_name",
        "matches",
        F.coalesce(F.col("distinct_ips"), F.lit(0)).alias("distinct_ips"),
        "first_ms",
        "last_ms",
    )


LOGIN_BURST_SUMMARY_SQL = f"""
WITH m AS ({FAILED_LOGIN_BURST_SQL}),
     ips AS (SELECT user_name, first_ip AS ip FROM m UNION ALL SELECT user_name, second_ip FROM m
             UNION ALL SELECT user_name, third_ip FROM m)
SELECT user_name, count(*) AS matches,
       (SELECT count(DISTINCT ip) FROM ips WHERE ips.user_name = m.user_name) AS distinct_ips,
       min(first_ms) AS first_ms, max(third_ms) AS last_ms
  FROM m GROUP BY user_name
"""


def breached_login_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful logins right after an unbroken run of failures that holds a
    burst: three adjacent failures within 10 s.

    A run is named by the last row before it that is no failure.  Both the
    failures of a run and the row that ends it see that name in a running
    scan, so a run of any length is only ever aggregated, never gathered.
    """
    df = read_feed(spark, base_dir, "login_attempts").where(F.col("ts").isNotNull() & F.col("user_name").isNotNull())
    status = F.coalesce(F.lower("status"), F.lit(""))
    df = df.select(
        "user_name", "ip", epoch_ms("ts").alias("ts_ms"), "seq",
        (status == "fail").alias("fail"), (status == "success").alias("success"),
    )
    at = F.struct("ts_ms", "seq")
    before = dict(order="ts_ms", ties=["seq"], keys=["user_name"], inclusive=False)
    df = running_scan(
        df, aggs=[("prev", "max", at), ("run", "max", F.when(~F.col("fail"), at))], distinct_on=["seq"], **before
    )
    # The row before a row knows its own predecessor: two rows back.
    df = running_scan(df, aggs=[("last", "max", F.struct("ts_ms", "seq", "prev"))], **before)
    third = F.col("last.prev")
    burst = (
        F.col("fail") & third.isNotNull() & (F.col("run").isNull() | (third > F.col("run")))
        & (F.col("ts_ms") - third["ts_ms"] < 10_000)
    )
    failed_ms = F.when(F.col("fail"), F.col("ts_ms"))
    per_ip = df.groupBy("user_name", F.col("run.seq").alias("run"), "ip").agg(
        F.count(failed_ms).alias("failures"),
        F.min(failed_ms).alias("first_ms"),
        F.max(failed_ms).alias("last_ms"),
        F.max(burst).alias("burst"),
        F.max(F.when(F.col("success"), F.struct("seq", "ts_ms", "ip"))).alias("login"),
    )
    failing_ip = F.col("ip").isNotNull() & (F.col("failures") > 0)
    runs = per_ip.groupBy("user_name", "run").agg(
        F.max("login").alias("login"),
        F.sum("failures").alias("failures"),
        F.min("first_ms").alias("first_failure_ms"),
        F.max("last_ms").alias("last_failure_ms"),
        F.count(F.when(failing_ip, 1)).alias("distinct_ips"),
        F.max(failing_ip & F.col("login").isNotNull()).alias("ip_seen"),
        F.max("burst").alias("burst"),
    )
    return runs.where(F.col("burst") & F.col("login").isNotNull()).select(
        "user_name",
        F.col("login.seq").alias("success_seq"),
        F.col("login.ts_ms").alias("success_ms"),
        F.col("login.ip").alias("success_ip"),
        "failures", "first_failure_ms", "last_failure_ms", "distinct_ips", "ip_seen",
    )


BREACHED_LOGIN_REPORT_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) user_name, ip, floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms, seq,
                  coalesce(lower(status), '') AS s
             FROM login_attempts WHERE ts IS NOT NULL),
     o AS (SELECT *, count(*) FILTER (WHERE s <> 'fail') OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
             FROM r WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq)),
     f AS (SELECT *, ts_ms - lag(ts_ms, 2) OVER (PARTITION BY user_name, run ORDER BY ts_ms, seq) AS span
             FROM o WHERE s = 'fail'),
     g AS (SELECT user_name, run, count(*) AS failures, min(ts_ms) AS first_failure_ms, max(ts_ms) AS last_failure_ms,
                  count(DISTINCT ip) AS distinct_ips, list(ip) AS ips
             FROM f GROUP BY ALL HAVING min(span) < 10000)
SELECT o.user_name, o.seq AS success_seq, o.ts_ms AS success_ms, o.ip AS success_ip, failures, first_failure_ms,
       last_failure_ms, distinct_ips, coalesce(list_contains(ips, o.ip), false) AS ip_seen
  FROM o JOIN g USING (user_name, run) WHERE o.s = 'success'
"""


def login_attack_campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users hit by failed-login bursts, linked into campaigns by the
    addresses they share, directly or through other users."""
    bursts = reuse(failed_login_burst(spark, base_dir))
    users = bursts.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("matches"), F.min("first_ms").alias("first_ms"), F.max("third_ms").alias("last_ms")
    )
    ips = F.explode(F.array_distinct(F.array_compact(F.array("first_ip", "second_ip", "third_ip"))))
    ties = reuse(bursts.select("user_name", ips.alias("ip")).distinct())
    # A user sorts before every address, so a campaign's smallest node is a user.
    user, address = F.concat(F.lit("0"), "user_name"), F.concat(F.lit("1"), "ip")
    roots = reuse(connected_components(ties.select(user.alias("u"), address.alias("v"))))
    of_node = roots.select(F.substr("node", F.lit(2)).alias("name"), F.substr("root", F.lit(2)).alias("campaign"), F.col("node").startswith("0").alias("is_user"))
    of_user = of_node.where("is_user").select(F.col("name").alias("user_name"), "campaign")
    placed = users.join(of_user, "user_name", "left").withColumn("campaign", F.coalesce("campaign", "user_name"))
    addresses = of_node.where("not is_user").groupBy("campaign").agg(F.count(F.lit(1)).alias("addresses"))
    whole = placed.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("campaign_users"), F.min("first_ms").alias("campaign_first_ms"), F.max("last_ms").alias("campaign_last_ms")
    ).join(addresses, "campaign", "left")
    return placed.join(whole, "campaign").select(
        "user_name", "matches", "campaign", "campaign_users", F.coalesce("addresses", F.lit(0)).alias("campaign_addresses"),
        "campaign_first_ms", "campaign_last_ms",
    )


LOGIN_ATTACK_CAMPAIGNS_SQL = f"""
WITH RECURSIVE m AS ({FAILED_LOGIN_BURST_SQL}),
     t AS (SELECT user_name, first_ip AS ip FROM m UNION SELECT user_name, second_ip FROM m UNION SELECT user_name, third_ip FROM m),
     l AS (SELECT DISTINCT a.user_name AS a, b.user_name AS b FROM t a JOIN t b USING (ip)),
     reached AS (SELECT DISTINCT user_name AS a, user_name AS b FROM m UNION SELECT r.a, l.b FROM reached r JOIN l ON r.b = l.a),
     c AS (SELECT a AS user_name, min(b) AS campaign FROM reached GROUP BY a),
     w AS (SELECT campaign, count(DISTINCT user_name) AS campaign_users, min(first_ms) AS campaign_first_ms, max(third_ms) AS campaign_last_ms
             FROM m JOIN c USING (user_name) GROUP BY campaign),
     i AS (SELECT campaign, count(DISTINCT ip) AS campaign_addresses FROM t JOIN c USING (user_name) GROUP BY campaign)
SELECT user_name, (SELECT count(*) FROM m WHERE m.user_name = c.user_name) AS matches, campaign, campaign_users, campaign_addresses,
       campaign_first_ms, campaign_last_ms
  FROM c JOIN w USING (campaign) JOIN i USING (campaign)
"""
