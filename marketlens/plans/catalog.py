"""Catalog of runnable jobs by name, for the command-line runner and tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import forecast, forest, market, models, target, training

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "alias_lookup": target.alias_lookup,
    "alias_conflicts": target.alias_conflicts,
    "alias_chains": target.alias_chains,
    "sales_clean": target.sales_clean,
    "sales_target": target.sales_target,
    "sales_target_as_written": target.sales_target_as_written,
    "sales_target_snapshot": target.sales_target_snapshot,
    "sales_date_span": target.sales_date_span,
    "alias_hits": target.alias_hits,
    "sales_current": target.sales_current,
    "geo_dimension": market.geo_dimension,
    "parcel_market_match": market.parcel_market_match,
    "parcel_profile": market.parcel_profile,
    "parcel_profile_approx": market.parcel_profile_approx,
    "permit_activity": market.permit_activity,
    "price_snapshots": market.price_snapshots,
    "price_conflicts": market.price_conflicts,
    "price_growth": market.price_growth,
    "demographic_profile": market.demographic_profile,
    "market_features": market.market_features,
    "market_timeline": market.market_timeline,
    "market_warehouse": market.market_warehouse,
    "place_name_repairs": market.place_name_repairs,
    "feature_null_counts": market.feature_null_counts,
    "training_table": training.training_table,
    "training_table_as_written": training.training_table_as_written,
    "builder_presence_flags": training.builder_presence_flags,
    "target_feature_coverage": training.target_feature_coverage,
    "performer_label": training.performer_label,
    "training_preview": training.training_preview,
    "train_test_split": training.train_test_split,
    "hash_split_threshold": training.hash_split_threshold,
    "household_extract": training.household_extract,
    "market_category_shares": training.market_category_shares,
    "market_attribute_means": training.market_attribute_means,
    "category_vocabulary": training.category_vocabulary,
    "enriched_table": training.enriched_table,
    "publish_model_tables": training.publish_model_tables,
    "attrition_report": training.attrition_report,
    "feature_screen": models.feature_screen,
    "trend_fitted_values": models.trend_fitted_values,
    "correlation_matrix": models.correlation_matrix,
    "vif_table": models.vif_table,
    "linear_model": models.linear_model,
    "linear_training_fit": models.linear_training_fit,
    "evaluate_linear": models.evaluate_linear,
    "evaluate_linear_in_sample": models.evaluate_linear_in_sample,
    "prediction_table": models.prediction_table,
    "market_scoring": models.market_scoring,
    "forest_model": forest.forest_model,
    "forest_oob_score": forest.forest_oob_score,
    "forest_scoring": forest.forest_scoring,
    "evaluate_forest": forest.evaluate_forest,
    "forest_prediction_table": forest.forest_prediction_table,
    "permutation_importance": forest.permutation_importance,
    "importance_ranking": forest.importance_ranking,
    "linear_permutation_importance": forest.linear_permutation_importance,
    "backward_elimination": forest.backward_elimination,
    "elimination_feature_table": forest.elimination_feature_table,
    "selected_forest_exam": forest.selected_forest_exam,
    "frozen_feature_projection": forest.frozen_feature_projection,
    "compare_models": forest.compare_models,
    "feature_redundancy": forest.feature_redundancy,
    "feature_group_importance": forest.feature_group_importance,
    "candidate_market_forecast": forecast.candidate_market_forecast,
    "comparable_markets": forecast.comparable_markets,
    "next_year_forecast": forecast.next_year_forecast,
    "next_year_forecast_errors": forecast.next_year_forecast_errors,
}
