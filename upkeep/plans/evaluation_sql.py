"""DuckDB reference queries for the evaluation jobs."""

_PREDICTIONS_CTE = """
logged AS (SELECT DISTINCT * FROM model_scores WHERE label IN (0, 1) AND prediction IN (0, 1) AND isfinite(score))"""

_THRESHOLDS_CTE = """
tallies AS (SELECT run_no, model, score, sum(label) AS ones, sum(1 - label) AS zeros FROM logged GROUP BY ALL),
thresholds AS (
    SELECT *, (sum(ones) OVER down)::BIGINT AS tp, (sum(zeros) OVER down)::BIGINT AS fp,
           sum(ones) OVER curve AS all_ones, sum(zeros) OVER curve AS all_zeros,
           row_number() OVER down AS step, count(*) OVER curve AS steps,
           coalesce(lead(ones) OVER down = ones AND lead(zeros) OVER down = zeros, false) AS moves_on_alike
    FROM tallies WINDOW curve AS (PARTITION BY run_no, model), down AS (curve ORDER BY score DESC))"""

MODEL_SCORE_SUMMARY = f"""
WITH {_PREDICTIONS_CTE}, {_THRESHOLDS_CTE},
rates AS (
    SELECT run_no, model, count(*) AS n, avg((label = prediction)::INT) AS accuracy,
           coalesce(avg(label) FILTER (prediction = 1), 0) AS precision,
           coalesce(avg(prediction) FILTER (label = 1), 0) AS recall,
           coalesce(2 * sum(label * prediction) / nullif(sum(label + prediction), 0), 0) AS f1
    FROM logged GROUP BY run_no, model),
areas AS (
    SELECT run_no, model, sum(ones * (all_zeros - fp + zeros / 2) / nullif(all_ones * all_zeros, 0)) AS roc_auc,
           coalesce(sum(ones / nullif(all_ones, 0) * tp / (tp + fp)), 0) AS pr_auc
    FROM thresholds GROUP BY run_no, model)
FROM rates JOIN areas USING (run_no, model)"""

CONFUSION_MATRICES = f"""
WITH {_PREDICTIONS_CTE}
SELECT run_no, model, cell // 2 AS label, cell % 2 AS prediction,
       count(*) FILTER (cell = 2 * offered.label + offered.prediction) AS n
FROM (SELECT *, unnest([0, 1, 2, 3]) AS cell FROM logged) offered GROUP BY run_no, model, cell"""

CLASSIFICATION_REPORTS = f"""
WITH {_PREDICTIONS_CTE},
classes AS (
    SELECT run_no, model, class::VARCHAR AS entry,
           coalesce(avg((label = class)::INT) FILTER (prediction = class), 0) AS precision,
           coalesce(avg((prediction = class)::INT) FILTER (label = class), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
           (count(*) FILTER (label = class))::DOUBLE AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM logged) WHERE class IN (label, prediction)
    GROUP BY run_no, model, class),
accuracies AS (SELECT run_no, model, avg((label = prediction)::INT) AS share FROM logged GROUP BY ALL)
FROM classes
UNION ALL SELECT run_no, model, 'accuracy', share, share, share, share FROM accuracies
UNION ALL SELECT run_no, model, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)
FROM classes GROUP BY ALL
UNION ALL SELECT run_no, model, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)
FROM classes GROUP BY run_no, model"""

LATEST_MODEL_REPORTS = f"""
SELECT model, entry, run_no, precision, recall, f1, support
FROM ({CLASSIFICATION_REPORTS}) QUALIFY run_no = max(run_no) OVER (PARTITION BY model)"""

ROC_POINTS = f"""
WITH {_PREDICTIONS_CTE}, {_THRESHOLDS_CTE},
points AS (
    SELECT run_no, model, row_number() OVER (PARTITION BY run_no, model ORDER BY step) AS point, score AS threshold,
           fp, tp, all_zeros, all_ones
    FROM thresholds WHERE step = 1 OR NOT moves_on_alike
    UNION ALL SELECT run_no, model, 0, NULL, 0, 0, all_zeros, all_ones FROM thresholds WHERE step = 1)
SELECT run_no, model, point, threshold, fp, tp, fp / nullif(all_zeros, 0) AS fpr, tp / nullif(all_ones, 0) AS tpr
FROM points"""

PRECISION_RECALL_POINTS = f"""
WITH {_PREDICTIONS_CTE}, {_THRESHOLDS_CTE}
SELECT run_no, model, steps - step AS point, score AS threshold, tp / (tp + fp) AS precision,
       coalesce(tp / nullif(all_ones, 0), 1) AS recall
FROM thresholds
UNION ALL SELECT run_no, model, steps, NULL, 1, 0 FROM thresholds WHERE step = 1"""

CONTAMINATION_FLAGS = """
WITH sorted AS (
    SELECT *, row_number() OVER (PARTITION BY detector ORDER BY score) - 1 AS place,
           0.98 * (count(*) OVER (PARTITION BY detector) - 1) AS wanted
    FROM (SELECT DISTINCT * FROM detector_scores WHERE isfinite(score))),
limits AS (
    SELECT detector, min(score) + (max(score) - min(score)) * (wanted - floor(wanted)) AS threshold
    FROM sorted WHERE place IN (floor(wanted), ceil(wanted)) GROUP BY detector, wanted)
SELECT detector, reading_id, score, threshold, (score > threshold)::INT AS flag
FROM sorted JOIN limits USING (detector)"""

DETECTOR_METRICS = f"""
SELECT detector, count(*) FILTER (flag = 1 AND anomaly = 1) AS tp, count(*) FILTER (flag > anomaly) AS fp,
       count(*) FILTER (flag < anomaly) AS fn, count(*) FILTER (flag = 0 AND anomaly = 0) AS tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
FROM ({CONTAMINATION_FLAGS}) JOIN readings USING (reading_id) GROUP BY detector"""

DETECTOR_AGREEMENT = f"""
WITH flags AS ({CONTAMINATION_FLAGS})
SELECT a.detector AS detector_a, b.detector AS detector_b, count(*) AS shared,
       count(*) FILTER (a.flag = 1 AND b.flag = 1) AS both_flagged, count(*) FILTER (a.flag > b.flag) AS only_a,
       count(*) FILTER (a.flag < b.flag) AS only_b, both_flagged / nullif(both_flagged + only_a + only_b, 0) AS jaccard
FROM flags a JOIN flags b USING (reading_id) WHERE a.detector < b.detector GROUP BY a.detector, b.detector"""

DETECTOR_CHART_POINTS = f"""
WITH shown AS (
    SELECT reading_id, row_number() OVER (ORDER BY reading_id) - 1 AS sample_index,
           if(isfinite(load), load, (SELECT avg(load) FROM readings WHERE isfinite(load))) AS load
    FROM readings)
SELECT detector, reading_id, sample_index, load, flag FROM ({CONTAMINATION_FLAGS}) JOIN shown USING (reading_id)"""
