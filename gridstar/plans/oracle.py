"""Reference SQL by query name, gathered from the jobs' modules."""

from __future__ import annotations

from gridstar.plans import conform, customers, deliveries, losses, places, quality, readings, rekeying

ORACLE_SQL = {
    "consumption_by_customer_month": readings.CONSUMPTION_BY_CUSTOMER_MONTH_SQL,
    "consumption_by_place_month": readings.CONSUMPTION_BY_PLACE_MONTH_SQL,
    "consumption_by_customer_type_year": readings.CONSUMPTION_BY_CUSTOMER_TYPE_YEAR_SQL,
    "top_consumers_per_state": readings.TOP_CONSUMERS_PER_STATE_SQL,
    "consumption_moving_average_3m": readings.CONSUMPTION_MOVING_AVERAGE_3M_SQL,
    "consumption_yoy_by_state": readings.CONSUMPTION_YOY_BY_STATE_SQL,
    "reading_gaps_per_customer": readings.READING_GAPS_PER_CUSTOMER_SQL,
    "estimated_reading_share": readings.ESTIMATED_READING_SHARE_SQL,
    "late_readings_report": readings.LATE_READINGS_REPORT_SQL,
    "check_reading_customer_fk": readings.CHECK_READING_CUSTOMER_FK_SQL,
    "monthly_losses_by_state": losses.MONTHLY_LOSSES_BY_STATE_SQL,
    "loss_totals_by_state_year": losses.LOSS_TOTALS_BY_STATE_YEAR_SQL,
    "losses_vs_consumption_by_state_month": losses.LOSSES_VS_CONSUMPTION_BY_STATE_MONTH_SQL,
    "normalize_place_spellings": places.NORMALIZE_PLACE_SPELLINGS_SQL,
    "find_new_locations": places.FIND_NEW_LOCATIONS_SQL,
    "find_new_states": places.FIND_NEW_STATES_SQL,
    "lookup_location_keys": places.LOOKUP_LOCATION_KEYS_SQL,
    "assign_serial_location_ids": places.ASSIGN_SERIAL_LOCATION_IDS_SQL,
    "legacy_composite_key_collisions": places.LEGACY_COMPOSITE_KEY_COLLISIONS_SQL,
    "export_dimension_legacy_keys": places.EXPORT_DIMENSION_LEGACY_KEYS_SQL,
    "build_location_dim": places.BUILD_LOCATION_DIM_SQL,
    "extend_location_dim": places.EXTEND_LOCATION_DIM_SQL,
    "incidents_at_new_places": places.INCIDENTS_AT_NEW_PLACES_SQL,
    "new_customers_by_month": customers.NEW_CUSTOMERS_BY_MONTH_SQL,
    "conflicting_customer_records": customers.CONFLICTING_CUSTOMER_RECORDS_SQL,
    "parse_date_texts": quality.PARSE_DATE_TEXTS_SQL,
    "check_primary_keys": quality.CHECK_PRIMARY_KEYS_SQL,
    "profile_columns": quality.PROFILE_COLUMNS_SQL,
    "state_code_anomalies": quality.STATE_CODE_ANOMALIES_SQL,
    "city_spelling_variants": quality.CITY_SPELLING_VARIANTS_SQL,
    "check_keys_by_delivery": deliveries.CHECK_KEYS_BY_DELIVERY_SQL,
    "conform_losses": conform.CONFORM_LOSSES_SQL,
    "publish_location_dimension": places.PUBLISH_LOCATION_DIMENSION_SQL,
    "migrate_legacy_location_keys": rekeying.MIGRATE_LEGACY_LOCATION_KEYS_SQL,
}
