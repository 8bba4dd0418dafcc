"""Full DuckDB statements for the jobs, composed from the operators' fragments.

Each entry computes, over the raw tables registered as views under their own
names, the same rows that the job of that name returns.  They serve as an
independent second implementation in the tests.
"""

from __future__ import annotations

from civicrank.operators import catalogue as cat
from civicrank.operators import engagement, evaluation, features, hybrid, lineage, prepare, quality, ranking
from civicrank.operators import serving, similarity, slate_history


def _items() -> str:
    return cat.CATALOGUE_ITEMS_SQL


def _clean() -> str:
    return quality.CLEAN_INTERACTIONS_SQL


def _standard() -> str:
    return prepare.STANDARDIZE_SQL.format(clean=_clean())


def _split() -> str:
    return prepare.TEMPORAL_SPLIT_SQL.format(standard=_standard())


def _train() -> str:
    return f"SELECT * EXCLUDE (split) FROM ({_split()}) WHERE split = 'train'"


def _truth() -> str:
    return prepare.GROUND_TRUTH_SQL.format(split=_split())


def _confidence() -> str:
    return features.CONFIDENCE_SQL.format(train=_train())


def _users() -> str:
    return features.USER_FEATURES_SQL.format(train=_train(), items=_items())


def _content() -> str:
    return features.ITEM_CONTENT_SQL.format(train=_train(), items=_items())


def _pop() -> str:
    return features.POPULARITY_SQL.format(confidence=_confidence())


def _affinity() -> str:
    return hybrid.CONTENT_AFFINITY_SQL.format(content=_content(), users=_users())


def _slates() -> str:
    return "SELECT DISTINCT * FROM published_slates"


def _per_user() -> str:
    return evaluation.PER_USER_METRICS_SQL.format(slates=_slates(), truth=_truth())


def statements() -> dict[str, str]:
    s = {
        "catalogue_items": _items(),
        "clean_interactions": _clean(),
        "input_quality_gate": quality.INPUT_QUALITY_SQL,
        "profile_interactions": quality.PROFILE_INTERACTIONS_SQL.format(catalogue_items=_items()),
        "standardize": _standard(),
        "temporal_split": _split(),
        "id_maps": prepare.ID_MAPS_SQL.format(split=_split()),
        "ground_truth": _truth(),
        "build_features": features.FEATURE_STATE_SQL.format(train=_train(), items=_items()),
        "recency_weight": features.RECENCY_SQL.format(train=_train()),
        "confidence_matrix": _confidence(),
        "item_content": _content(),
        "user_features": _users(),
        "item_features": features.ITEM_FEATURES_SQL.format(train=_train(), items=_items()),
        "popularity_scores": _pop(),
        "popular_top_k": ranking.POPULAR_TOP_K_SQL.format(pop=_pop(), items=_items()),
        "popularity_slates": ranking.POPULARITY_SLATES_SQL.format(pop=_pop(), train=_train(), items=_items()),
        "hybrid_user_state": hybrid.USER_STATE_SQL.format(confidence=_confidence(), users=_users()),
        "content_affinity": _affinity(),
        "cold_start_scores": hybrid.COLD_START_SQL.format(affinity=_affinity(), pop=_pop()),
        "per_user_ranking_metrics": _per_user(),
        "metrics_k_sweep": evaluation.K_SWEEP_SQL.format(per_user=_per_user()),
        "catalogue_coverage": evaluation.COVERAGE_SQL.format(slates=_slates(), train=_train()),
        "intra_list_diversity": evaluation.DIVERSITY_SQL.format(slates=_slates(), content=_content()),
        "cold_start_slice": evaluation.COLD_SLICE_SQL.format(per_user=_per_user(), train=_train(),
                                                             truth=_truth()),
        "metrics_by_category": evaluation.BY_CATEGORY_SQL.format(per_user=_per_user(), users=_users()),
        "seen_items_in_slates": evaluation.SEEN_SQL.format(train=_train()),
        "post_scoring_gate": evaluation.POST_SCORING_SQL.format(valid=quality.VALID_ROWS_SQL),
        "data_fingerprint": lineage.FINGERPRINT_SQL.format(confidence=_confidence()),
        "model_history": lineage.MODEL_HISTORY_SQL,
        "slate_lineage_check": lineage.SLATE_LINEAGE_SQL,
        "slate_experiment_kpis": engagement.EXPERIMENT_KPIS_SQL,
        "feedback_loop_share": engagement.FEEDBACK_LOOP_SQL.format(items=_items()),
        "engagement_drift_by_month": engagement.ENGAGEMENT_DRIFT_SQL.format(clean=_clean(), items=_items()),
        "slate_acceptance_report": slate_history.ACCEPTANCE_SQL.format(items=_items(), popular=(
            f"SELECT 0, item_id FROM ({_pop()}) p(item_id, pop_sum, pop_score) "
            "ORDER BY round(pop_score, 9) DESC, item_id LIMIT 20")),
        "current_slates": slate_history.CURRENT_SLATES_SQL,
        "serve_requests_from_batches": serving.SERVE_SQL.format(pop=_pop()),
        "similar_programs": similarity.SIMILAR_SQL.format(confidence=_confidence()),
    }
    for key, name in [
        ("check_schema", "schema_validation"), ("check_min_rows", "minimum_volume"),
        ("check_missing_ids", "missing_identifiers"), ("check_ratings", "invalid_interaction_values"),
        ("check_timestamps", "invalid_timestamps"), ("check_orphans", "reference_integrity"),
        ("check_duplicates", "duplicate_records"),
    ]:
        s[key] = (f"SELECT * FROM ({quality.INPUT_QUALITY_SQL}) AS q(name, severity, passed, "
                  f"n_violations, n_total, violation_fraction) WHERE name = '{name}'")
    return s
