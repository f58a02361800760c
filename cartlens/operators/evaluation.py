"""Metrics of a scored table ``(label int, score double)``.

A row predicts 1 when its score is strictly above the threshold; a null or
NaN score never does.  Every metric is an aggregate: confusion counts are one
conditional aggregate, the threshold sweep aggregates rows into the 101 grid
cells before any running sum, and the ROC curve takes running sums over the
distinct scores split into ranges, so no task ever holds more than one range.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import above, is_real, zero_if_undefined
from cartlens.session import materialize

DEFAULT_THRESHOLD = 0.22

# Distinct scores handled by one task when accumulating ROC points.
SCORES_PER_RANGE = 1_000_000
MAX_RANGES = 10_000


def threshold_predictions(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                          score: str = "score") -> DataFrame:
    """Adds ``pred``: 1 when the score is strictly above the threshold, else 0."""
    return scored.withColumn("pred", above(score, threshold).cast("int"))


def confusion_matrix(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Counts per (label, pred) over {0,1} x {0,1}, empty cells included."""
    pred = above("score", threshold)
    label = F.col("label")
    cells = [(lab, p) for lab in (0, 1) for p in (0, 1)]
    counts = scored.agg(*[
        F.count(F.when((label == lab) & (pred if p else ~pred), 1)).alias(f"n{lab}{p}")
        for lab, p in cells])
    rows = F.array(*[F.struct(F.lit(lab).alias("label"), F.lit(p).alias("pred"),
                              F.col(f"n{lab}{p}").alias("n")) for lab, p in cells])
    return counts.select(F.explode(rows).alias("cell")).select("cell.*")


def classification_report(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages."""
    cm = confusion_matrix(scored, threshold)
    wide = cm.agg(*[F.sum(F.when((F.col("label") == lab) & (F.col("pred") == p), F.col("n")))
                    .alias(f"n{lab}{p}") for lab in (0, 1) for p in (0, 1)])
    tn, fp, fn, tp = (F.col(c) for c in ("n00", "n01", "n10", "n11"))
    total = tn + fp + fn + tp

    def f1(p, r):
        return zero_if_undefined(2 * p * r, p + r)

    p0, r0 = zero_if_undefined(tn, tn + fn), zero_if_undefined(tn, tn + fp)
    p1, r1 = zero_if_undefined(tp, tp + fp), zero_if_undefined(tp, tp + fn)
    s0, s1 = tn + fp, fn + tp
    f0, f1_ = f1(p0, r0), f1(p1, r1)

    def weighted(a, b):
        return zero_if_undefined(a * s0 + b * s1, total)

    def row(name, precision, recall, f1_score, support):
        return F.struct(F.lit(name).alias("class_name"),
                        precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"),
                        f1_score.cast("double").alias("f1"),
                        support.cast("bigint").alias("support"))

    null = F.lit(None)
    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1_, s1),
        row("accuracy", null, null, zero_if_undefined(tn + tp, total), total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1_) / 2, total),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1_), total),
    )
    return wide.select(F.explode(rows).alias("r")).select(
        "r.class_name", "r.precision", "r.recall", "r.f1", "r.support")


def _score_counts(scored: DataFrame) -> DataFrame:
    valid = scored.where(F.col("label").isin(0, 1) & is_real("score"))
    return valid.groupBy("score").agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("pos"),
        F.count(F.when(F.col("label") == 0, 1)).alias("neg"))


def _cumulative_counts(counts: DataFrame) -> DataFrame:
    """Adds cum_pos / cum_neg: rows with score >= this score, plus totals P and N.

    The distinct scores are cut into ranges by approximate quantiles; running
    sums are taken inside each range, then shifted by the totals of all higher
    ranges (a table of one row per range).
    """
    n_scores = counts.count()
    n_ranges = max(1, min(MAX_RANGES, math.ceil(n_scores / SCORES_PER_RANGE)))
    if n_ranges > 1:
        probs = [i / n_ranges for i in range(1, n_ranges)]
        cuts = sorted(set(counts.approxQuantile("score", probs, 1.0 / (4 * n_ranges))))
        splits = [-math.inf] + [c for c in cuts if math.isfinite(c)] + [math.inf]
        ranged = Bucketizer(splits=splits, inputCol="score", outputCol="range") \
            .transform(counts)
    else:
        ranged = counts.withColumn("range", F.lit(0.0))
    totals = ranged.groupBy("range").agg(F.sum("pos").alias("r_pos"),
                                         F.sum("neg").alias("r_neg"))
    higher = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = totals.select(
        "range",
        F.coalesce(F.sum("r_pos").over(higher), F.lit(0)).alias("pos_above"),
        F.coalesce(F.sum("r_neg").over(higher), F.lit(0)).alias("neg_above"),
        F.sum("r_pos").over(everything).alias("P"),
        F.sum("r_neg").over(everything).alias("N"))
    within = Window.partitionBy("range").orderBy(F.desc("score")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranged.join(F.broadcast(offsets), "range")
            .select("score", "pos", "neg", "P", "N",
                    (F.col("pos_above") + F.sum("pos").over(within)).alias("cum_pos"),
                    (F.col("neg_above") + F.sum("neg").over(within)).alias("cum_neg")))


def _rate(num, den):
    return F.when(den > 0, num / den)


def roc_curve(scored: DataFrame) -> DataFrame:
    """One ROC point per distinct score plus the origin at +infinity."""
    counts = materialize(_score_counts(scored))
    cum = _cumulative_counts(counts)
    points = cum.select(F.col("score").alias("threshold"),
                        _rate(F.col("cum_neg"), F.col("N")).alias("fpr"),
                        _rate(F.col("cum_pos"), F.col("P")).alias("tpr"))
    totals = counts.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("P"),
                        F.coalesce(F.sum("neg"), F.lit(0)).alias("N"))
    origin = totals.select(F.lit(math.inf).alias("threshold"),
                           _rate(F.lit(0), F.col("N")).alias("fpr"),
                           _rate(F.lit(0), F.col("P")).alias("tpr"))
    return origin.unionByName(points)


def roc_auc(scored: DataFrame) -> DataFrame:
    """Trapezoidal area under the ROC curve, with the counts of rows used."""
    cum = _cumulative_counts(materialize(_score_counts(scored)))
    # Trapezoid between this score's point and the previous (higher) one.
    area = (F.col("neg") * (2 * F.col("cum_pos") - F.col("pos"))) / 2.0
    agg = cum.agg(F.sum(area).alias("area"), F.first("P").alias("P"),
                  F.first("N").alias("N"))
    return agg.select(
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               F.col("area") / (F.col("P") * F.col("N"))).alias("auc"),
        F.coalesce(F.col("P"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("N"), F.lit(0)).cast("bigint").alias("n_neg"))


def roc_auc_value(scored: DataFrame) -> float | None:
    return roc_auc(scored).first()["auc"]


def threshold_sweep(scored: DataFrame, steps: int = 100) -> DataFrame:
    """Positive-class precision, recall and F1 at thresholds i/steps, i = 0..steps."""
    spark = scored.sparkSession
    s = F.col("score")
    real = is_real("score")
    # Highest grid index i with i/steps < score, from -1 (none) to steps.
    c = F.ceil(F.least(F.greatest(s, F.lit(-1.0)), F.lit(2.0)) * steps).cast("int") - 1
    c = F.when(((c + 1) / F.lit(float(steps))) < s, c + 1).otherwise(c)
    c = F.when((c / F.lit(float(steps))) >= s, c - 1).otherwise(c)
    c = F.least(F.greatest(c, F.lit(-1)), F.lit(steps))
    rows = scored.where(F.col("label").isin(0, 1))
    positive = F.col("label") == 1
    # Rows without a usable score sit in cell -2: they count only as labelled rows.
    cells = (rows.groupBy(F.when(real, c).otherwise(F.lit(-2)).alias("cell"))
             .agg(F.count(F.when(real, 1)).alias("n"),
                  F.count(F.when(real & positive, 1)).alias("n_pos"),
                  F.count(F.when(positive, 1)).alias("n_label_pos")))
    grid = spark.range(0, steps + 1).select(F.col("id").cast("int").alias("cell"))
    # Both windows run over at most steps + 3 aggregated cells.
    at_or_above = Window.orderBy(F.desc("cell")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    swept = (grid.join(cells, "cell", "full").fillna(0, ["n", "n_pos", "n_label_pos"])
             .select("cell",
                     F.sum("n").over(at_or_above).alias("n_pred_pos"),
                     F.sum("n_pos").over(at_or_above).alias("tp"),
                     F.sum("n_label_pos").over(everything).alias("n_label_pos"))
             .where(F.col("cell") >= 0))
    precision = zero_if_undefined("tp", "n_pred_pos")
    recall = zero_if_undefined("tp", "n_label_pos")
    return (swept.select((F.col("cell") / F.lit(float(steps))).alias("threshold"),
                         F.col("n_pred_pos").cast("bigint").alias("n_pred_pos"),
                         F.col("tp").cast("bigint").alias("tp"),
                         precision.alias("precision"), recall.alias("recall"))
            .withColumn("f1", zero_if_undefined(2 * F.col("precision") * F.col("recall"),
                                                F.col("precision") + F.col("recall"))))


def baseline_scores(rows: DataFrame) -> DataFrame:
    """Score candidates by their purchase rate, a model-free baseline.

    ``rows`` are training rows (or any rows with the rate and label); the
    result has the ``label`` and ``score`` columns every metric reads.
    """
    return rows.select("user_id", "product_id", F.col("reordered").alias("label"),
                       F.col("user_prod_ord_rate").alias("score"))


# Reference SQL over the baseline scores of the training rows (DuckDB) -------

def _scored_sql() -> str:
    from cartlens.operators.features import FEATURE_CTES
    return FEATURE_CTES + """,
scored AS (SELECT user_id, product_id, reordered AS label, user_prod_ord_rate AS score
           FROM matrix WHERE eval_set = 'train'),
predicted AS (SELECT *, CASE WHEN score > 0.22 AND NOT isnan(score) THEN 1 ELSE 0 END AS pred
              FROM scored)
"""


THRESHOLD_PREDICTIONS_SQL = _scored_sql() + "SELECT user_id, product_id, label, score, pred FROM predicted"

CONFUSION_MATRIX_SQL = _scored_sql() + """
SELECT g.label, g.pred, count(p.label) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(label, pred)
LEFT JOIN predicted p ON p.label = g.label AND p.pred = g.pred
GROUP BY g.label, g.pred
"""

CLASSIFICATION_REPORT_SQL = _scored_sql() + """,
cm AS (SELECT count(*) FILTER (WHERE label = 0 AND pred = 0) AS tn,
              count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp,
              count(*) FILTER (WHERE label = 1 AND pred = 0) AS fn,
              count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp
       FROM predicted WHERE label IN (0, 1)),
m AS (SELECT *, coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
             coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
             tn + fp AS s0, fn + tp AS s1, tn + fp + fn + tp AS n FROM cm),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
                coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1 FROM m)
SELECT '0' AS class_name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce((tn + tp) / nullif(n, 0), 0), n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0),
                 coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0),
                 coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0), n FROM f
"""

_ROC_CTES = """,
v AS (SELECT label, score FROM scored
      WHERE label IN (0, 1) AND score IS NOT NULL AND NOT isnan(score)),
t AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM v),
d AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM v GROUP BY score),
c AS (SELECT score, pos, neg, sum(pos) OVER (ORDER BY score DESC) AS cp,
             sum(neg) OVER (ORDER BY score DESC) AS cn FROM d)
"""

ROC_CURVE_SQL = _scored_sql() + _ROC_CTES + """
SELECT CAST('infinity' AS DOUBLE) AS threshold, CASE WHEN N > 0 THEN 0.0 END AS fpr,
       CASE WHEN P > 0 THEN 0.0 END AS tpr FROM t
UNION ALL
SELECT c.score, CASE WHEN t.N > 0 THEN c.cn / t.N END, CASE WHEN t.P > 0 THEN c.cp / t.P END
FROM c, t
"""

ROC_AUC_SQL = _scored_sql() + _ROC_CTES + """
SELECT CASE WHEN t.P > 0 AND t.N > 0
            THEN (SELECT sum(neg * (2 * cp - pos)) FROM c) / 2.0 / (t.P * t.N) END AS auc,
       t.P AS n_pos, t.N AS n_neg
FROM t
"""

THRESHOLD_SWEEP_SQL = _scored_sql() + """,
g AS (SELECT CAST(range AS DOUBLE) / 100.0 AS threshold FROM range(0, 101)),
s AS (SELECT g.threshold, count(v.label) AS n_pred_pos,
             count(v.label) FILTER (WHERE v.label = 1) AS tp
      FROM g LEFT JOIN (SELECT * FROM scored WHERE label IN (0, 1) AND NOT isnan(score)) v
        ON v.score > g.threshold
      GROUP BY g.threshold),
r AS (SELECT s.*, coalesce(tp / nullif(n_pred_pos, 0), 0) AS precision,
             coalesce(tp / nullif((SELECT count(*) FROM scored WHERE label = 1), 0), 0) AS recall
      FROM s)
SELECT threshold, n_pred_pos, tp, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM r
"""
