"""A/B comparison of feed click-through rate between experiment buckets.

Users carry an experiment bucket (``exp_group``). ``ab_test_ctr`` compares the CTR of a
treatment bucket with a control bucket over a date range with Welch's t-test, in four
common ways:

- ``user_ctr``: each user's likes / views, one unit per user who viewed;
- ``smoothed_ctr``: (likes + a * g) / (views + a), where g is the user's bucket's overall
  CTR, which pulls users with few views towards the bucket mean;
- ``linearized_likes``: likes - k * views with k the control bucket's overall CTR, a
  per-user metric whose difference in means has the sign of the difference in CTR
  (Budylin et al., WSDM 2018);
- ``bucket_ctr``: users hashed into sub-buckets, one unit per sub-bucket with the
  sub-bucket's total likes / total views.

``aa_test_ctr`` checks the split itself: two buckets that received the same treatment are
compared many times on random halves of their users, and the share of comparisons that
come out significant should stay near the test's level.

The feed is reduced once, partially aggregated, to per-user counts, and those to sums per
(bucket, sub-bucket): a table no larger than buckets x sub-buckets. Every method is
derived from these sums. The smoothed and linearized metrics depend on a bucket's CTR,
but their means and variances are linear and quadratic in it, so they come from per-user
sums computed before it is known - no per-user row is ever joined back to its bucket,
which would put a whole bucket on one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import DateLike, days_of, likes, views
from feedpulse.functions.stats import two_sided_p_value

METHODS = ("user_ctr", "smoothed_ctr", "linearized_likes", "bucket_ctr")
DEFAULT_SMOOTHING = 5.0
DEFAULT_SUB_BUCKETS = 50

_SUMS = ("n", "sx", "sxx", "sw", "sy", "sww", "syy", "syw", "l", "v", "sll", "slv", "svv", "k", "sc", "scc")


def _sample_variance(n: Column, total: Column, squares: Column) -> Column:
    """Sample variance from a count, a sum and a sum of squares (NULL below two units)."""
    return F.when(n > 1, F.greatest(F.lit(0.0), (squares - total * total / n) / (n - 1)))


def experiment_sums(
    feed: DataFrame,
    first_day: DateLike,
    last_day: DateLike,
    smoothing: float = DEFAULT_SMOOTHING,
    sub_buckets: int = DEFAULT_SUB_BUCKETS,
) -> DataFrame:
    """One row per experiment bucket with the sums every method is derived from.

    Units are users with at least one view in the range; likes and views count rows whose
    action is exactly 'like' or 'view'. n users, sums of x = l / v and x^2; of
    w = 1 / (v + a), y = l * w and their products; of l, v, l^2, l * v and v^2; and k
    sub-buckets with sums of their CTR c and c^2.
    """
    a = F.lit(float(smoothing))
    per_user = (
        days_of(feed, first_day, last_day)
        .groupBy("exp_group", "user_id")
        .agg(likes().alias("l"), views().alias("v"))
        .where(F.col("v") > 0)
    )
    w = F.lit(1.0) / (F.col("v") + a)
    y = F.col("l") * w
    x = F.col("l") / F.col("v")
    l, v = F.col("l").cast("double"), F.col("v").cast("double")
    per_sub_bucket = per_user.groupBy(
        "exp_group", F.pmod(F.xxhash64("user_id"), F.lit(sub_buckets)).alias("sub_bucket")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(x * x).alias("sxx"),
        F.sum(w).alias("sw"),
        F.sum(y).alias("sy"),
        F.sum(w * w).alias("sww"),
        F.sum(y * y).alias("syy"),
        F.sum(y * w).alias("syw"),
        F.sum("l").alias("l"),
        F.sum("v").alias("v"),
        F.sum(l * l).alias("sll"),
        F.sum(l * v).alias("slv"),
        F.sum(v * v).alias("svv"),
    )
    c = F.col("l") / F.col("v")
    return per_sub_bucket.groupBy("exp_group").agg(
        *[F.sum(k).alias(k) for k in _SUMS[:13]],
        F.count(F.lit(1)).alias("k"),
        F.sum(c).alias("sc"),
        F.sum(c * c).alias("scc"),
    )


def _method_rows(side: str, smoothing: float) -> dict[str, tuple[Column, Column, Column]]:
    """(units, sum, sum of squares) of each method for one side of a pair ('c' or 't')."""
    a = F.lit(float(smoothing))

    def col(name: str) -> Column:
        return F.col(f"{side}_{name}")

    ctr = col("l") / col("v")
    kappa = F.col("c_l") / F.col("c_v")
    return {
        "user_ctr": (col("n"), col("sx"), col("sxx")),
        "smoothed_ctr": (
            col("n"),
            col("sy") + a * ctr * col("sw"),
            col("syy") + F.lit(2.0) * a * ctr * col("syw") + a * a * ctr * ctr * col("sww"),
        ),
        "linearized_likes": (
            col("n"),
            col("l") - kappa * col("v"),
            col("sll") - F.lit(2.0) * kappa * col("slv") + kappa * kappa * col("svv"),
        ),
        "bucket_ctr": (col("k"), col("sc"), col("scc")),
    }


def ab_test_ctr(
    feed: DataFrame,
    first_day: DateLike,
    last_day: DateLike,
    pairs: Sequence[tuple[int, int]],
    smoothing: float = DEFAULT_SMOOTHING,
    sub_buckets: int = DEFAULT_SUB_BUCKETS,
) -> DataFrame:
    """Welch's t-test of treatment against control for each (control, treatment) pair.

    One row per pair and method when both buckets have units. ``difference`` is treatment
    mean minus control mean; ``t_stat``, ``dof`` and the two-sided ``p_value`` are NULL
    when a bucket has fewer than two units or both variances are 0.
    """
    asked = feed.sparkSession.createDataFrame(
        [(int(c), int(t)) for c, t in pairs], "control_group INT, treatment_group INT"
    )
    sums = experiment_sums(feed, first_day, last_day, smoothing, sub_buckets)
    # Each pair as two role rows joined to the bucket sums once, then folded back to one
    # row per pair: the sums - and the log under them - are read once.
    roles = asked.select(
        "control_group",
        "treatment_group",
        F.explode(
            F.array(
                F.struct(F.lit("c").alias("role"), F.col("control_group").alias("exp_group")),
                F.struct(F.lit("t").alias("role"), F.col("treatment_group").alias("exp_group")),
            )
        ).alias("r"),
    ).select("control_group", "treatment_group", "r.role", "r.exp_group")
    both = roles.join(sums, "exp_group")
    joined = (
        both.groupBy("control_group", "treatment_group")
        .agg(
            *[F.max(F.when(F.col("role") == side, F.col(k))).alias(f"{side}_{k}") for side in ("c", "t") for k in _SUMS]
        )
        .where(F.col("c_n").isNotNull() & F.col("t_n").isNotNull())
    )
    c_side, t_side = _method_rows("c", smoothing), _method_rows("t", smoothing)

    def unit(name: str) -> Column:
        (cn, cs, css), (tn, ts, tss) = c_side[name], t_side[name]
        return F.struct(
            F.lit(name).alias("method"),
            cn.cast("long").alias("control_units"),
            tn.cast("long").alias("treatment_units"),
            cs.alias("_cs"),
            css.alias("_css"),
            ts.alias("_ts"),
            tss.alias("_tss"),
        )

    per_method = joined.select(
        "control_group", "treatment_group", F.explode(F.array(*[unit(m) for m in METHODS])).alias("m")
    ).select("control_group", "treatment_group", "m.*")
    cn, tn = F.col("control_units"), F.col("treatment_units")
    t_stat, dof = _welch(cn, F.col("_cs"), F.col("_css"), tn, F.col("_ts"), F.col("_tss"))
    tested = per_method.select(
        "control_group",
        "treatment_group",
        "method",
        "control_units",
        "treatment_units",
        (F.col("_cs") / cn).alias("control_mean"),
        (F.col("_ts") / tn).alias("treatment_mean"),
        (F.col("_ts") / tn - F.col("_cs") / cn).alias("difference"),
        t_stat.alias("t_stat"),
        dof.alias("dof"),
    )
    return tested.withColumn("p_value", two_sided_p_value(F.col("t_stat"), F.col("dof")))


def _welch(
    a_units: Column, a_sum: Column, a_squares: Column, b_units: Column, b_sum: Column, b_squares: Column
) -> tuple[Column, Column]:
    """Welch t statistic (b minus a) and degrees of freedom from counts, sums and squares."""
    se_a = _sample_variance(a_units, a_sum, a_squares) / a_units
    se_b = _sample_variance(b_units, b_sum, b_squares) / b_units
    se2 = se_a + se_b
    t_stat = F.when(se2 > 0, (b_sum / b_units - a_sum / a_units) / F.sqrt(se2))
    dof = F.when(se2 > 0, se2 * se2 / (se_a * se_a / (a_units - 1) + se_b * se_b / (b_units - 1)))
    return t_stat, dof


def aa_test_ctr(
    feed: DataFrame,
    first_day: DateLike,
    last_day: DateLike,
    group_a: int,
    group_b: int,
    replicates: int = 100,
    fraction: float = 0.5,
    alpha: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Repeated A/A tests of per-user CTR between two buckets on random user subsamples.

    Replicate r keeps a user when a hash of (user_id, r, seed) falls in the lowest
    ``fraction`` of its range, independently per replicate, and runs Welch's t-test of
    per-user CTR (users who viewed in the range) between ``group_a`` and ``group_b``.
    One row per replicate with units in both buckets; ``significant`` is p_value < alpha.

    Each user's row is expanded into its replicate flags and partially aggregated in the
    same stage, so only per-replicate sums of both buckets are shuffled.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must lie in (0, 1]")
    resolution = 1_000_000
    per_user = (
        days_of(feed, first_day, last_day)
        .where(F.col("exp_group").isin(int(group_a), int(group_b)))
        .groupBy("exp_group", "user_id")
        .agg(likes().alias("l"), views().alias("v"))
        .where(F.col("v") > 0)
    )
    x = F.col("l") / F.col("v")
    replicate = F.explode(F.sequence(F.lit(0), F.lit(int(replicates) - 1))).alias("replicate")
    sampled = per_user.select("exp_group", "user_id", x.alias("x"), replicate).where(
        F.pmod(F.xxhash64("user_id", "replicate", F.lit(int(seed))), F.lit(resolution))
        < F.lit(int(round(fraction * resolution)))
    )
    in_a, in_b = F.col("exp_group") == F.lit(int(group_a)), F.col("exp_group") == F.lit(int(group_b))
    # Both buckets' sums in one aggregate per replicate: one scan of the log, no join.
    joined = sampled.groupBy("replicate").agg(
        F.count_if(in_a).alias("a_n"),
        F.sum(F.when(in_a, F.col("x"))).alias("a_s"),
        F.sum(F.when(in_a, F.col("x") * F.col("x"))).alias("a_ss"),
        F.count_if(in_b).alias("b_n"),
        F.sum(F.when(in_b, F.col("x"))).alias("b_s"),
        F.sum(F.when(in_b, F.col("x") * F.col("x"))).alias("b_ss"),
    ).where((F.col("a_n") > 0) & (F.col("b_n") > 0))
    t_stat, dof = _welch(F.col("a_n"), F.col("a_s"), F.col("a_ss"), F.col("b_n"), F.col("b_s"), F.col("b_ss"))
    tested = joined.select(
        F.col("replicate").cast("int").alias("replicate"),
        F.lit(int(group_a)).alias("group_a"),
        F.lit(int(group_b)).alias("group_b"),
        F.col("a_n").alias("units_a"),
        F.col("b_n").alias("units_b"),
        (F.col("a_s") / F.col("a_n")).alias("mean_a"),
        (F.col("b_s") / F.col("b_n")).alias("mean_b"),
        t_stat.alias("t_stat"),
        dof.alias("dof"),
    ).withColumn("p_value", two_sided_p_value(F.col("t_stat"), F.col("dof")))
    return tested.withColumn("significant", F.col("p_value") < F.lit(float(alpha)))
