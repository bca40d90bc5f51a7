"""DuckDB SQL for the queries in ``modelling`` that do not train a model."""

from candlemill.plans.inputs_sql import (
    SERIES_WINDOW,
    HOLDOUT,
    PRICED_BARS,
    TRAINING,
    correlation,
    round_even,
)

TRAINING_ROWS = TRAINING

HOLDOUT_SPLIT = (
    f"SELECT ticker, date, position, split, target_up_tomorrow FROM ({HOLDOUT})"
)

CLASS_WEIGHTS = f"""
SELECT *, {round_even("100 * down_rows / nullif(up_rows, 0)", 0)} / 100 AS ratio,
       if(target_up_tomorrow = 1, ratio, 1) AS weight
FROM (
    SELECT ticker, date, target_up_tomorrow, count(*) FILTER (target_up_tomorrow = 0) OVER () AS down_rows,
           count(*) FILTER (target_up_tomorrow = 1) OVER () AS up_rows
    FROM ({HOLDOUT}) WHERE split = 'train'
)
"""

DATE_HOLDOUT_SPLIT = f"""
WITH dated AS MATERIALIZED (
    SELECT ticker, date, label_date FROM ({TRAINING})
    JOIN (SELECT ticker, date, lead(date) OVER series AS label_date FROM ({PRICED_BARS}) {SERIES_WINDOW})
         USING (ticker, date)
), test_dates AS (
    SELECT date FROM (SELECT DISTINCT date FROM dated)
    QUALIFY row_number() OVER (ORDER BY date DESC) <= (count(*) OVER () + 4) // 5
)
SELECT *, CASE WHEN label_date IS NULL THEN 'unlabelled' WHEN date >= cut_date THEN 'test'
               WHEN label_date >= cut_date THEN 'purged' ELSE 'train' END AS split
FROM (SELECT *, (SELECT min(date) FROM test_dates) AS cut_date FROM dated)
"""

VARIABLE_VALUES = f"""
UNPIVOT (SELECT ticker, date, target_up_tomorrow AS label, COLUMNS(* EXCLUDE (ticker, date))::DOUBLE FROM ({TRAINING}))
ON COLUMNS(* EXCLUDE (ticker, date, label)) INTO NAME variable VALUE value
"""

INDICATOR_DECILES = f"""
SELECT variable AS feature, decile, count(*) AS row_count, min(value) AS min_value, max(value) AS max_value,
       avg(label::DOUBLE) AS up_rate
FROM (
    SELECT *, (1 + 10 * (rank() OVER (PARTITION BY variable ORDER BY value) - 1)
                   // count(*) OVER (PARTITION BY variable))::INT AS decile
    FROM ({VARIABLE_VALUES}) WHERE variable NOT IN ('above_sma20', 'above_sma50', 'target_up_tomorrow')
)
GROUP BY ALL
"""

FEATURE_DRIFT = f"""
WITH binned AS MATERIALIZED (
    SELECT variable AS feature, split, date, cut_date,
           least(9, 10 * count(*) FILTER (split = 'train') OVER smaller
                    // count(*) FILTER (split = 'train') OVER (PARTITION BY variable)) AS bin
    FROM ({VARIABLE_VALUES}) JOIN ({DATE_HOLDOUT_SPLIT}) USING (ticker, date)
    WHERE variable != 'target_up_tomorrow'
    WINDOW smaller AS (PARTITION BY variable ORDER BY value RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
), usual AS (
    SELECT feature, bin_no, greatest(avg(if(bin = bin_no, 1, 0)), 0.0001) AS q
    FROM binned, range(10) AS bins(bin_no) WHERE split = 'train' GROUP BY ALL
), monthly AS (
    SELECT feature, date_trunc('month', date)::DATE AS month_start, bin_no, count(*) AS row_count,
           greatest(avg(if(bin = bin_no, 1, 0)), 0.0001) AS p
    FROM binned, range(10) AS bins(bin_no) WHERE date >= cut_date GROUP BY ALL
)
SELECT feature, month_start, row_count, sum((p - q) * ln(p / q)) AS psi, psi > 0.25 AS drifted
FROM monthly JOIN usual USING (feature, bin_no) GROUP BY feature, month_start, row_count
"""

INDICATOR_CORRELATIONS = f"""
WITH cells AS MATERIALIZED ({VARIABLE_VALUES})
SELECT a.variable AS variable_a, b.variable AS variable_b, count(*) AS row_count,
       {correlation("a.value", "b.value")} AS correlation
FROM cells AS a JOIN cells AS b ON a.ticker = b.ticker AND a.date = b.date AND a.variable < b.variable
GROUP BY ALL
"""


def build_rule_report_sql(source_sql: str) -> str:
    """Build classification report SQL for the three baseline rules over the training rows in ``source_sql``."""
    return f"""
    WITH calls AS (
        SELECT target_up_tomorrow AS label, unnest(['always_up', 'momentum', 'above_sma20']) AS rule,
               unnest([1, if(daily_return_pct > 0, 1, 0), above_sma20]) AS prediction
        FROM ({source_sql})
    ), classes AS MATERIALIZED (
        SELECT rule, class, count(*) FILTER (label = class) AS support,
               count(*) FILTER (label = class AND prediction = class) AS hits,
               coalesce(hits / nullif(count(*) FILTER (prediction = class), 0), 0) AS p,
               coalesce(hits / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
        FROM (SELECT *, unnest([0, 1]) AS class FROM calls) GROUP BY rule, class
    ), totals AS (
        SELECT rule, sum(support)::BIGINT AS total, sum(hits) / total AS correct,
               {round_even("1e4 * sum(hits) / total", 0)} / 100 AS accuracy_pct
        FROM classes GROUP BY rule
    ), lines(rule, line, "precision", recall, f1, support) AS (
        SELECT rule, if(class = 1, 'up', 'down'), p, r, f, support FROM classes
        UNION ALL SELECT rule, 'accuracy', correct, correct, correct, total FROM totals
        UNION ALL SELECT rule, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY rule
        UNION ALL SELECT rule, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
                         weighted_avg(f, support), sum(support)::BIGINT FROM classes GROUP BY rule
    )
    SELECT lines.*, accuracy_pct FROM lines JOIN totals USING (rule)
    """


BASELINE_CLASSIFICATION_REPORT = build_rule_report_sql(
    f"SELECT * FROM ({HOLDOUT}) WHERE split = 'test'"
)

MEAN_LOG_LOSS = (
    "avg(-ln(greatest(if(target_up_tomorrow = 1, prob_up, 1 - prob_up), 1e-15)))"
)

# ROC AUC is derived from the mean ranks of the positive class, as in the Mann-Whitney U test.
BASELINE_LOG_LOSS = f"""
WITH forecasts AS (
    SELECT split, target_up_tomorrow, unnest(['base_rate', 'rsi_trend', 'rsi_reversal']) AS forecast,
           unnest([base_rate, rsi_14 / 100, 1 - rsi_14 / 100]) AS prob_up
    FROM (SELECT *, avg(target_up_tomorrow) FILTER (split = 'train') OVER () AS base_rate FROM ({HOLDOUT}))
    WHERE base_rate IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY forecast, split ORDER BY prob_up)
              + (count(*) OVER (PARTITION BY forecast, split, prob_up) - 1) / 2 AS mean_rank
    FROM forecasts
)
SELECT forecast, split, count(*) AS row_count, {MEAN_LOG_LOSS} AS log_loss,
       (avg(mean_rank) FILTER (target_up_tomorrow = 1) - (sum(target_up_tomorrow) + 1) / 2)
           / nullif(count(*) FILTER (target_up_tomorrow = 0), 0) AS auc
FROM ranked GROUP BY ALL
"""
