"""Tables behind an interactive viewer: ranges, scaled values, per-year maps, name matching, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.months import midmonth_date, next_ym, ym_to_key
from panelcast.functions.names import display_name, safe_name, trim_ws
from panelcast.functions.numeric import clamp_scale, round_half_even, round_near_even
from panelcast.operators.backtest import broadcast_if_small
from panelcast.operators.quantiles import exact_quantiles

ANOM_RANGE = (-3.0, 3.0)
LAST_OBSERVED_YEAR = 2024


def value_range(annual: DataFrame, lo_p: float = 0.01, hi_p: float = 0.99, digits: int = 1) -> DataFrame:
    """Display range per metric: exact interpolated percentiles of ``temp_c``, and ±3 for anomalies."""
    lo, hi = exact_quantiles(annual, "temp_c", [lo_p, hi_p])
    return annual.sparkSession.createDataFrame(
        [("abs", lo, hi), ("anom", ANOM_RANGE[0], ANOM_RANGE[1])], "metric STRING, lo DOUBLE, hi DOUBLE"
    ).select("metric", round_half_even("lo", digits).alias("lo"), round_half_even("hi", digits).alias("hi"))


def approx_value_range(annual: DataFrame, lo_p: float = 0.01, hi_p: float = 0.99, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles with a mergeable sketch; rank error at most ``n / accuracy``."""
    q = F.percentile_approx("temp_c", [lo_p, hi_p], accuracy)
    return annual.agg(q.alias("q")).select(F.col("q")[0].alias("lo"), F.col("q")[1].alias("hi"))


def scale_values(annual: DataFrame, ranges: DataFrame) -> DataFrame:
    """Clamp annual values to their display range and rescale to 0..1 (null for null or zero range)."""
    r = ranges.groupBy().agg(
        F.max(F.when(F.col("metric") == "abs", F.col("lo"))).alias("abs_lo"),
        F.max(F.when(F.col("metric") == "abs", F.col("hi"))).alias("abs_hi"),
        F.max(F.when(F.col("metric") == "anom", F.col("lo"))).alias("anom_lo"),
        F.max(F.when(F.col("metric") == "anom", F.col("hi"))).alias("anom_hi"),
    )
    j = annual.crossJoin(F.broadcast(r))
    return j.select(
        "series",
        "year",
        clamp_scale("temp_c", F.col("abs_lo"), F.col("abs_hi")).alias("t_abs"),
        clamp_scale("anom", F.col("anom_lo"), F.col("anom_hi")).alias("t_anom"),
    )


def display_table(annual: DataFrame) -> DataFrame:
    """Annual rows keyed by display name, one per (year, display): the greater series key wins."""
    d = annual.withColumn("display", display_name("series"))
    best = d.groupBy("year", "display").agg(F.max(F.struct("series", "anom", "temp_c")).alias("b"))
    return best.select("year", "display", F.col("b.series").alias("series"), F.col("b.anom").alias("anom"), F.col("b.temp_c").alias("temp_c"))


def year_value_maps(annual: DataFrame) -> DataFrame:
    """Per year, maps from display name to anomaly (3 decimals) and to temperature (2 decimals).

    This is the export form of the viewer payload: one row per year holds
    every series, so a row grows with the number of series.  For lookups at
    scale use :func:`year_snapshot`, which stays a join.
    """
    t = display_table(annual)
    return t.groupBy("year").agg(
        F.map_from_entries(F.collect_list(F.struct("display", round_half_even("anom", 3)))).alias("anom"),
        F.map_from_entries(F.collect_list(F.struct("display", round_half_even("temp_c", 2)))).alias("abs"),
    )


def normalize_names(places: DataFrame) -> DataFrame:
    """File-safe key and display name of each place name."""
    return places.select("place_id", "name", safe_name("name").alias("safe_name"), display_name("name").alias("display_name"))


def name_keys(annual: DataFrame) -> DataFrame:
    """Display names present in any year, with the series each one resolves to."""
    d = annual.select("series").distinct().withColumn("display", display_name("series"))
    return d.groupBy("display").agg(F.max("series").alias("series"))


def resolve_names(places: DataFrame, aliases: DataFrame, keys: DataFrame) -> DataFrame:
    """Match place names to series through aliases, exclusions and three spellings.

    The trimmed name is looked up once in the alias list; a null target
    excludes the place.  The key is the (aliased) name with ``_`` as spaces,
    dots deleted and trimmed; it is tried as is, with hyphens as spaces, then
    with spaces as hyphens.  Matching is case-sensitive.
    """
    a = aliases.select(F.col("name").alias("_alias"), F.col("target").alias("_target"), F.lit(True).alias("_aliased"))
    p = places.select("place_id", "name").withColumn("_trim", trim_ws("name"))
    p = p.join(broadcast_if_small(a, 1_000_000), p["_trim"] == a["_alias"], "left")
    aliased = F.coalesce(F.col("_aliased"), F.lit(False))
    base = F.when(aliased, F.col("_target")).otherwise(F.col("_trim"))
    key = trim_ws(F.regexp_replace(F.translate(base, "_", " "), r"\.", ""))
    p = p.withColumn("key", key)
    tries = p.select(
        "place_id",
        F.posexplode(F.array(F.col("key"), F.translate("key", "-", " "), F.translate("key", " ", "-"))).alias("pos", "cand"),
    ).filter(F.col("cand").isNotNull())
    hits = tries.join(keys, tries["cand"] == keys["display"]).groupBy("place_id").agg(
        F.min(F.struct("pos", "display", "series")).alias("h")
    )
    return p.join(hits, "place_id", "left").select(
        "place_id", "name", "key", F.col("h.display").alias("display"), F.col("h.series").alias("series")
    )


def snapshot_year(annual: DataFrame, preferred: int = LAST_OBSERVED_YEAR) -> DataFrame:
    """One row: the preferred year when present, else the latest year."""
    return annual.agg(
        F.when(F.count_if(F.col("year") == preferred) > 0, F.lit(preferred)).otherwise(F.max("year")).cast("int").alias("year")
    )


def year_snapshot(resolved: DataFrame, annual: DataFrame, preferred: int = LAST_OBSERVED_YEAR) -> DataFrame:
    """One anomaly per place for the shown year; null when unmatched, excluded or absent."""
    yr = F.broadcast(snapshot_year(annual, preferred))
    vals = display_table(annual).join(yr, "year").select("display", round_half_even("anom", 3).alias("value"))
    return resolved.select("place_id", "display").crossJoin(yr).join(vals, "display", "left").select(
        "place_id", "year", "value"
    )


def dense_series(annual: DataFrame, last_observed: int = LAST_OBSERVED_YEAR) -> DataFrame:
    """Every series aligned to all years of the table, with null gaps and projections marked.

    Years are few (bounded by the calendar), so they are numbered on a small
    table and broadcast to the series.
    """
    years = annual.select("year").distinct()
    years = years.withColumn("idx", (F.row_number().over(Window.orderBy("year")) - 1).cast("int"))
    grid = annual.select("series").distinct().crossJoin(broadcast_if_small(years, 100_000))
    vals = annual.select("series", "year", round_half_even("anom", 3).alias("value"))
    return grid.join(vals, ["series", "year"], "left").select(
        "series", "year", "idx", "value", (F.col("year") > last_observed).alias("is_projection")
    )


def annual_trend(dense: DataFrame) -> DataFrame:
    """Least-squares line of each series' values against year position, with slope per decade."""
    pts = dense.filter(F.col("value").isNotNull())
    per = dense.select("series").distinct().join(
        pts.groupBy("series").agg(
            F.count("*").alias("n_points"),
            F.regr_slope("value", F.col("idx").cast("double")).alias("_s"),
            F.regr_intercept("value", F.col("idx").cast("double")).alias("_i"),
            F.first("value").alias("_v"),
        ),
        "series",
        "left",
    )
    n = F.coalesce(F.col("n_points"), F.lit(0)).cast("bigint")
    slope = F.when(n >= 2, F.col("_s")).otherwise(F.lit(0.0))
    inter = F.when(n >= 2, F.col("_i")).when(n == 1, F.col("_v")).otherwise(F.lit(0.0))
    return per.select("series", n.alias("n_points"), slope.alias("slope"), inter.alias("intercept"), (slope * 10).alias("slope_per_decade"))


def series_extent(dense: DataFrame) -> DataFrame:
    """Minimum, midpoint, maximum and span (1e-6 when flat) of each series' values."""
    agg = dense.groupBy("series").agg(F.min("value").alias("ymin"), F.max("value").alias("ymax"))
    span = F.col("ymax") - F.col("ymin")
    return agg.select(
        "series",
        "ymin",
        ((F.col("ymin") + F.col("ymax")) / 2).alias("ymid"),
        "ymax",
        F.when(span == 0, F.lit(1e-6)).otherwise(span).alias("span"),
    )


def aligned_history(annual: DataFrame) -> DataFrame:
    """One row per series with ``anom`` and ``abs``, arrays of rounded values for all years of the table.

    The years are few (bounded by the calendar), so they are numbered on a small
    table.  A series' own values are put in order, and the gaps before, between
    and after them are filled with nulls, in one pass over its array.
    """
    years = annual.select("year").distinct()
    numbered = years.select("year", (F.row_number().over(Window.orderBy("year")) - 1).alias("at"), F.count("*").over(Window.partitionBy()).alias("n"))
    rows = annual.join(broadcast_if_small(numbered, 100_000), "year")
    point = F.struct("at", round_near_even("anom", 3).alias("anom"), round_near_even("temp_c", 2).alias("abs"))
    series = rows.groupBy("series").agg(F.array_sort(F.collect_list(point)).alias("points"), F.first("n").cast("int").alias("n"))

    def filled(name: str) -> F.Column:
        points, nothing = F.col("points"), F.lit(None).cast("double")
        before = lambda i: F.when(i > 0, F.get(points, i - 1)["at"]).otherwise(F.lit(-1))
        parts = F.transform(points, lambda p, i: F.concat(F.array_repeat(nothing, p["at"] - before(i) - 1), F.array(p[name])))
        return F.concat(F.flatten(parts), F.array_repeat(nothing, F.col("n") - F.element_at(points, -1)["at"] - 1))

    return series.select("series", filled("anom").alias("anom"), filled("abs").alias("abs"))


def _slope(values: str) -> F.Column:
    """Least-squares slope of an array's values over their positions; 0 below two values."""
    points = F.filter(F.transform(values, lambda v, i: F.struct(i.cast("double").alias("x"), v.alias("y"))), lambda p: p["y"].isNotNull())

    def total(term) -> F.Column:
        return F.aggregate(points, F.lit(0.0), lambda acc, p: acc + term(p))

    n, x, y = F.size(points), total(lambda p: p["x"]), total(lambda p: p["y"])
    slope = (n * total(lambda p: p["x"] * p["y"]) - x * y) / (n * total(lambda p: p["x"] * p["x"]) - x * x)
    return F.when(n >= 2, slope).otherwise(F.lit(0.0))


def place_panels(resolved: DataFrame, annual: DataFrame, preferred: int = LAST_OBSERVED_YEAR) -> DataFrame:
    """The info panel of every place: two rows, for anomalies (``anom``) and temperatures (``abs``).

    ``history`` has a value for each year of the table, projections included.
    ``value`` is that of the shown year; count, trend per decade and extremes
    are those of the history.  Places without a series keep both rows, with
    nulls for all years.
    """
    years = annual.agg(F.array_sort(F.collect_set("year")).alias("years"))
    shown = years.crossJoin(snapshot_year(annual, preferred))
    empty = F.transform("years", lambda _: F.lit(None).cast("double"))
    places = resolved.select("place_id", "series").join(aligned_history(annual), "series", "left").crossJoin(F.broadcast(shown))
    both = F.array(*[F.struct(F.lit(m).alias("metric"), F.coalesce(m, empty).alias("history")) for m in ("anom", "abs")])
    return places.select("place_id", "series", "year", "years", F.inline(both)).select(
        "place_id",
        "metric",
        "series",
        "year",
        F.get("history", F.array_position("years", F.col("year")).cast("int") - 1).alias("value"),
        "history",
        F.size(F.array_compact("history")).cast("long").alias("n_points"),
        (_slope("history") * 10).alias("slope_per_decade"),
        F.array_min("history").alias("y_min"),
        F.array_max("history").alias("y_max"),
    )


def month_keys(forecasts: DataFrame) -> DataFrame:
    """Each distinct cutoff as key, mid-month date and next month, with feed rows whose key disagrees."""
    key = ym_to_key("cutoff_ym")
    return forecasts.groupBy("cutoff_ym").agg(
        F.count_if(F.col("cutoff_key").isNotNull() & (F.col("cutoff_key") != key)).alias("feed_key_mismatch")
    ).select(
        "cutoff_ym",
        ym_to_key("cutoff_ym").alias("cutoff_key"),
        midmonth_date(F.floor(ym_to_key("cutoff_ym") / 12), F.pmod(ym_to_key("cutoff_ym"), F.lit(12)) + 1).alias("cutoff_date"),
        next_ym("cutoff_ym").alias("next_ym"),
        "feed_key_mismatch",
    )
