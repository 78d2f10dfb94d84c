"""DeLong's test for ROC AUC differences (DeLong, DeLong and Clarke-Pearson, 1988)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.domain import HUMAN, LABEL
from botsieve.operators.curves import compute_curve_points
from botsieve.operators.keyed import salted_join
from botsieve.storage.folders import checkpoint

_SIDES = ("best", "rival")


def compute_paired_auc(
    best_scores: DataFrame, challenger_scores: DataFrame, model_col: str
) -> DataFrame:
    """Compare each challenger with the best model on the accounts that both scored.

    Returns both ROC AUCs and the standard error of their difference. Each account's placement
    value (its fraction of concordant pairs) comes from the model's curve, avoiding a cross join.
    """
    baseline = best_scores.select("account_id", LABEL, F.col("score").alias("best"))
    paired = challenger_scores.withColumnRenamed("score", "rival").join(
        baseline, ["account_id", LABEL]
    )
    scores = checkpoint(
        paired.unpivot([model_col, "account_id", LABEL], _SIDES, "side", "score")
    )
    placements = compute_curve_points(scores, [model_col, "side"]).select(
        model_col,
        "side",
        F.col("threshold").alias("score"),
        F.expr("try_divide(n_bot - false_pos + bots / 2, n_bot)").alias("of_human"),
        F.expr("try_divide(true_pos - humans / 2, n_human)").alias("of_bot"),
    )
    is_human = F.col(LABEL) == HUMAN
    placement = F.when(is_human, F.col("of_human")).otherwise(F.col("of_bot"))
    account_placements = (
        salted_join(
            scores, placements, [model_col, "side", "score"], spread_by="account_id"
        )
        .groupBy(model_col, "account_id", LABEL)
        .agg(
            *(
                F.max(F.when(F.col("side") == side, placement)).alias(side)
                for side in _SIDES
            )
        )
    )

    def variance_of_mean(condition: Column) -> Column:
        differences = F.when(condition, F.col("best") - F.col("rival"))
        return F.try_divide(F.var_samp(differences), F.count(differences))

    return account_placements.groupBy(model_col).agg(
        F.count_if(is_human).alias("n_human"),
        F.count_if(~is_human).alias("n_bot"),
        *(
            F.avg(F.when(is_human, F.col(side))).alias(f"{side}_roc_area")
            for side in _SIDES
        ),
        F.sqrt(variance_of_mean(is_human) + variance_of_mean(~is_human)).alias(
            "standard_error"
        ),
    )
