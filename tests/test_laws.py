"""Laws every window report keeps on the stored tables."""

from pyspark.sql import functions as F

from botsieve.plans import stored, topic


def test_events_are_clicks_plus_views_and_sum_to_valid_events(spark, data_root):
    base = f"{data_root}/odd"
    stats = topic.event_window_stats(spark, base)
    assert stats.where(F.col("event_count") != F.col("click_count") + F.col("view_count")).count() == 0
    total = stats.agg(F.sum("event_count")).first()[0]
    assert total == topic.parse_events(spark, base).count()
    ips = topic.ip_counters(spark, base)
    assert ips.agg(F.sum("event_count")).first()[0] == total


def test_capped_and_exact_verdicts_agree(spark, data_root):
    base = f"{data_root}/sf0.01"
    capped = topic.category_sets_capped(spark, base).select("ip", "window_start", "over_limit")
    exact = topic.event_window_stats(spark, base).select(
        "ip", "window_start", (F.size("categories") > 10).alias("exact_over"))
    joined = capped.join(exact, ["ip", "window_start"], "full")
    assert joined.where(F.col("over_limit").isNull() | F.col("exact_over").isNull()).count() == 0
    assert joined.where(F.col("over_limit") != F.col("exact_over")).count() == 0


def test_bot_members_are_statistics_members(spark, data_root):
    base = f"{data_root}/odd"
    bots = stored.bots_set(spark, base).select("member")
    stats = stored.statistics_set(spark, base).select("member")
    assert bots.exceptAll(stats).count() == 0


def test_detected_bots_are_the_flagged_windows(spark, data_root):
    base = f"{data_root}/sf0.001"
    flagged = topic.judged_windows(spark, base).where("is_bot").select("ip", "window_start")
    found = topic.detect_bots(spark, base).select("ip", "window_start")
    assert flagged.exceptAll(found).count() == 0 and found.exceptAll(flagged).count() == 0
    per_ip = topic.bot_windows_per_ip(spark, base)
    assert per_ip.agg(F.sum("bot_windows")).first()[0] == found.count()
