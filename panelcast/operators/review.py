"""Reviews of suspicious values: against neighbours, in published figures, and in forecasts before release."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.months import month_key, ym_to_key
from panelcast.operators import normals
from panelcast.operators.quality import DEFAULT_LIMITS, MAD_SCALE

FLAGS = ["flag_abs_range", "flag_z_gt3", "flag_zrob_gt4", "flag_jump_gt15"]


def outlier_review(flags: DataFrame, anomalies: DataFrame, countries: DataFrame) -> DataFrame:
    """Each flagged reading beside the median anomaly of its country's other series in the same month.

    Anomalies are ranked within country and month.  Without a reading's own, the
    median of the others lies at one or two of the three ranks around the middle,
    so no list of a country's series is ever built.  Flagged readings are few and
    join by series, so the anomalies are dealt out only once, by country and month.
    """
    found = flags.filter("flag_any_outlier").select(
        "series", F.struct("year", "month", "temp_c", sum(F.col(f).cast("int") for f in FLAGS).alias("n_flags")).alias("reading")
    )
    found = found.groupBy("series").agg(F.collect_list("reading").alias("readings"))
    mine = F.filter("readings", lambda r: (r["year"] == F.col("year")) & (r["month"] == F.col("month")))
    placed = anomalies.select("series", "year", "month", "anomaly_c").join(countries, "series", "left").join(found, "series", "left").select(
        "series", "country", "year", "month", "anomaly_c", F.get(mine, F.lit(0)).alias("reading")
    )
    valued = F.col("anomaly_c").isNotNull()
    month = Window.partitionBy("country", "year", "month")
    ranked = placed.filter(valued | F.col("reading").isNotNull()).select(
        "series", "country", "year", "month", "anomaly_c", "reading.temp_c", "reading.n_flags",
        F.row_number().over(month.orderBy(F.col("anomaly_c").asc_nulls_last(), "series")).alias("rank"),
    )
    n = F.when(F.col("country").isNotNull(), F.count("anomaly_c").over(month))
    half = F.floor(F.count("anomaly_c").over(month) / 2)
    ranked = ranked.withColumns({"n": F.coalesce(n, F.lit(0)), "half": half})
    around = [F.max(F.when(F.col("rank") == F.col("half") + i, F.col("anomaly_c"))).over(month) for i in range(3)]
    asked = ranked.withColumn("around", F.array(*around)).filter(F.col("n_flags").isNotNull()).withColumn("n_peers", F.col("n") - valued.cast("int"))

    def peer(place: F.Column) -> F.Column:
        # Ranks from the reading's own on move up by one, as it is no peer of its own.
        rank = place + (valued & (place >= F.col("rank"))).cast("int")
        return F.get("around", (rank - F.col("half")).cast("int"))

    middle = (peer(F.floor((F.col("n_peers") + 1) / 2)) + peer(F.floor(F.col("n_peers") / 2) + 1)) / 2
    return asked.withColumn("peer_anomaly", F.when(F.col("n_peers") > 0, middle)).select(
        "series", "country", "year", "month", "temp_c", "n_flags", "anomaly_c", "n_peers", "peer_anomaly", (F.col("anomaly_c") - F.col("peer_anomaly")).alias("departure")
    )


def outlier_impact(flags: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Each series' normals, annual anomalies and trend with all readings (``_all``) and without flagged ones (``_kept``).

    Both sides are columns of one table that is shuffled once, by series.
    """
    marked = flags.select("series", "year", "month", "temp_c", "flag_any_outlier")
    sides = normals.reference_windows(marked, overrides).withColumn("kept", F.when(~F.col("flag_any_outlier"), F.col("temp_c"))).withColumnRenamed("temp_c", "all")
    sides = sides.repartition("series")
    inside = F.col("year").between(F.col("ref_start"), F.col("ref_end"))
    monthly = sides.groupBy("series", "month").agg(*[F.avg(F.when(inside, F.col(s))).alias(s) for s in ("all", "kept")])
    yearly = sides.groupBy("series", "year").agg(*[F.when(F.count(s) >= 10, F.avg(s)).alias(s) for s in ("all", "kept")])
    of_series = Window.partitionBy("series")
    based = F.col("year").between(*normals.ANNUAL_BASE)
    anoms = yearly.select("series", "year", "all", "kept", *[(F.col(s) - F.avg(F.when(based, F.col(s))).over(of_series)).alias(f"anom_{s}") for s in ("all", "kept")])

    def shift(a: str, b: str) -> F.Column:
        largest = F.max(F.abs(F.col(a) - F.col(b)))
        return F.when(largest < 1e-9, F.lit(0.0)).otherwise(largest)

    def slope(s: str) -> F.Column:
        return F.when(F.count(s) >= 2, 10 * F.regr_slope(F.col(s), F.col("year").cast("double")))

    figures = anoms.groupBy("series").agg(
        F.count("all").alias("years_all"), F.count("kept").alias("years_kept"), shift("anom_all", "anom_kept").alias("anom_shift"),
        slope("anom_all").alias("slope_all"), slope("anom_kept").alias("slope_kept"),
    )
    counted = sides.groupBy("series").agg(F.count_if("flag_any_outlier").alias("n_flagged"))
    shifted = monthly.groupBy("series").agg(shift("all", "kept").alias("normal_shift"))
    return counted.join(figures, "series").join(shifted, "series").select(
        "series", "n_flagged", "years_all", "years_kept", "normal_shift", "anom_shift", "slope_all", "slope_kept"
    )


def release_check(accepted: DataFrame, panel: DataFrame, limits: dict[str, float] = DEFAULT_LIMITS) -> DataFrame:
    """The latest forecasts with outlier scores against their series' history, and which of them to hold back.

    Scores use the history's values of the same calendar month, up to the
    cutoff.  A forecast is ``flagged`` beyond any limit, and ``held`` if all
    later ones of its series and model are flagged as well: they have run away.
    """
    newest = accepted.join(F.broadcast(accepted.agg(F.max("cutoff_ym").alias("cutoff_ym"))), "cutoff_ym", "left_semi")
    newest = newest.select("series", "model", "cutoff_ym", "horizon", "year", "month", "pred_c", month_key("year", "month").alias("k"))
    cutoff = newest.agg(F.max(ym_to_key("cutoff_ym")).alias("cutoff"))
    past = panel.select("series", "month", "temp_c", month_key("year", "month").alias("k")).join(F.broadcast(cutoff), F.col("k") <= F.col("cutoff"))
    x = F.col("temp_c")
    middle = past.withColumn("median", F.median(x).over(Window.partitionBy("series", "month")))
    stats = middle.groupBy("series", "month").agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd"), F.first("median").alias("median"), F.median(F.abs(x - F.col("median"))).alias("mad")
    )
    y = F.col("pred_c")
    scored = newest.join(stats, ["series", "month"], "left").withColumns({
        "z": F.when((F.col("n") >= 2) & (F.col("sd") > 0), (y - F.col("mean")) / F.col("sd")),
        "z_robust": F.when(F.col("mad") > 0, (y - F.col("median")) / (F.lit(MAD_SCALE) * F.col("mad"))),
    })
    before = past.select("series", (F.col("k") + 1).alias("k"), F.col("temp_c").alias("observed"))
    in_order = Window.partitionBy("series", "model").orderBy("k")
    previous = F.max(y).over(in_order.rangeBetween(-1, -1))
    scored = scored.join(before, ["series", "k"], "left").withColumn("temp_prev", F.coalesce(previous, "observed"))
    beyond = (F.abs(y) > limits["abs_limit"], F.abs(F.col("z")) > limits["z_limit"], F.abs(F.col("z_robust")) > limits["zrob_limit"], F.abs(y - F.col("temp_prev")) > limits["jump_limit"])
    flagged = scored.withColumn("flagged", F.greatest(*[F.coalesce(b, F.lit(False)) for b in beyond]))
    held = F.min("flagged").over(in_order.rowsBetween(0, Window.unboundedFollowing))
    return flagged.withColumn("held", held).select("series", "model", "cutoff_ym", "horizon", "year", "month", "pred_c", "z", "z_robust", "temp_prev", "flagged", "held")
