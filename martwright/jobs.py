"""Registry of the jobs available on the command line, grouped by subject area."""

from martwright.plans.operations.monitoring import (
    recent_run_steps,
    run_audit_summary,
    run_step_history,
    source_freshness,
)
from martwright.plans.orders.catchup import orders_scheduled_catchup, pending_load_dates
from martwright.plans.orders.deletions import orders_deletion_sync
from martwright.plans.orders.extract import order_extract_retries
from martwright.plans.orders.gate import orders_publish_gate
from martwright.plans.orders.masters import shop_dimensions_refresh
from martwright.plans.orders.runs import (
    orders_extract_to_sales,
    orders_recovery_from_log,
)
from martwright.plans.orders.sales import (
    daily_orders_load,
    order_detail_report,
    order_layer_counts,
    orders_backfill,
)
from martwright.plans.orders.staging import orders_staging_upsert
from martwright.plans.retail.channel_stars import (
    campaign_star_load,
    segment_category_sales,
    webshop_product_sales,
    webshop_star_load,
    weekday_campaign_sales,
)
from martwright.plans.retail.customers import (
    customer_history_load,
    customer_keys_incremental,
    sales_by_customer_version,
)
from martwright.plans.retail.database import database_publish_readback
from martwright.plans.retail.kpis import (
    approx_active_customers,
    sales_kpi_cube,
    sales_kpi_drilldown,
)
from martwright.plans.retail.late_customers import late_arriving_dimension_load
from martwright.plans.retail.normalized import (
    load_route_reconciliation,
    retail_normalize_orders,
    star_from_normalized,
)
from martwright.plans.retail.products import (
    product_sku_catalog,
    product_snowflake,
    snowflake_category_weekday_sales,
)
from martwright.plans.retail.quality import (
    dimension_conflict_report,
    retail_grain_check,
    retail_quarantine,
)
from martwright.plans.retail.reports import (
    category_sales,
    daily_store_sales,
    hourly_sales,
    payment_share,
    product_rank_in_category,
    region_running_sales,
    sales_detail_report,
    segment_summary,
    store_daypart_sales,
    top_products,
)
from martwright.plans.retail.star import (
    customer_dimension,
    date_dimension,
    retail_star_load,
)
from martwright.plans.retail.stock import stock_balance_by_month
from martwright.plans.trips.analytics import (
    approx_fare_percentiles,
    daily_trip_summary,
    first_last_trip_per_day,
    holiday_trip_effect,
    top_fares_per_day,
    trip_band_summary,
    trip_column_profile,
    trip_fare_sequence,
    trip_features,
    trips_per_holiday,
)
from martwright.plans.trips.fare_model import fare_model_check
from martwright.plans.trips.layouts import (
    trips_compaction,
    trips_format_conversion,
    trips_partitioned_layout,
)
from martwright.plans.trips.maintenance import (
    trips_update_delete_merge,
    trips_version_history,
)
from martwright.plans.trips.medallion import (
    trips_gold_airport,
    trips_medallion_gold,
    trips_silver,
)
from martwright.plans.trips.publication import catalog_publish_readback
from martwright.plans.uploads.csv_orders import csv_orders_load, csv_schema_inference
from martwright.plans.users.account_files import account_files_load
from martwright.plans.users.activity import (
    post_activity_daily_incremental,
    user_post_summary_incremental,
)
from martwright.plans.users.addresses import (
    posts_with_address_at_time,
    user_address_changes,
    user_address_snapshot,
    user_load_change_summary,
    users_as_of,
)
from martwright.plans.users.erasure import user_erasure
from martwright.plans.users.marts import (
    post_fact_mart,
    user_activity_report,
    user_dimension_mart,
    user_warehouse_build,
)
from martwright.plans.users.privacy import masked_user_view, role_based_views
from martwright.plans.users.profiles import (
    email_key_reconciliation,
    linked_account_groups,
    profile_coverage_summary,
    profile_loyalty_enrichment,
    user_profile_integration,
)
from martwright.plans.users.quality import mart_test_suite, orphan_posts
from martwright.plans.users.staging import posts_insert_new, users_staging_upsert
from martwright.plans.weather.countries import (
    continent_population,
    countries_full_refresh,
    country_density_ranking,
    country_staging_upsert,
)
from martwright.plans.weather.daily import (
    daily_weather_mart,
    weather_quality_summary,
    weather_staging_upsert,
)
from martwright.plans.weather.extraction import api_extract_landing
from martwright.plans.weather.positions import position_readings_load
from martwright.streaming.polls import stream_poll_health
from martwright.streaming.sales import stream_daily_sales
from martwright.streaming.trips import stream_hourly_zone_trips, stream_trips_to_table

JOBS_BY_AREA = {
    "uploads": (
        csv_orders_load,
        csv_schema_inference,
    ),
    "weather": (
        countries_full_refresh,
        continent_population,
        country_density_ranking,
        country_staging_upsert,
        weather_staging_upsert,
        daily_weather_mart,
        weather_quality_summary,
        position_readings_load,
        api_extract_landing,
    ),
    "retail": (
        webshop_star_load,
        campaign_star_load,
        weekday_campaign_sales,
        segment_category_sales,
        webshop_product_sales,
        customer_keys_incremental,
        customer_history_load,
        sales_by_customer_version,
        database_publish_readback,
        sales_kpi_drilldown,
        sales_kpi_cube,
        approx_active_customers,
        retail_normalize_orders,
        star_from_normalized,
        load_route_reconciliation,
        product_snowflake,
        snowflake_category_weekday_sales,
        product_sku_catalog,
        retail_quarantine,
        retail_grain_check,
        dimension_conflict_report,
        category_sales,
        daily_store_sales,
        top_products,
        payment_share,
        segment_summary,
        region_running_sales,
        product_rank_in_category,
        hourly_sales,
        store_daypart_sales,
        sales_detail_report,
        retail_star_load,
        customer_dimension,
        date_dimension,
        late_arriving_dimension_load,
        stock_balance_by_month,
    ),
    "users": (
        user_post_summary_incremental,
        post_activity_daily_incremental,
        user_address_snapshot,
        users_as_of,
        user_address_changes,
        posts_with_address_at_time,
        user_load_change_summary,
        user_dimension_mart,
        post_fact_mart,
        user_activity_report,
        user_warehouse_build,
        masked_user_view,
        role_based_views,
        user_profile_integration,
        profile_loyalty_enrichment,
        profile_coverage_summary,
        email_key_reconciliation,
        linked_account_groups,
        mart_test_suite,
        orphan_posts,
        users_staging_upsert,
        posts_insert_new,
        account_files_load,
        user_erasure,
    ),
    "orders": (
        pending_load_dates,
        orders_scheduled_catchup,
        order_extract_retries,
        orders_publish_gate,
        shop_dimensions_refresh,
        daily_orders_load,
        orders_backfill,
        order_detail_report,
        order_layer_counts,
        orders_staging_upsert,
        orders_extract_to_sales,
        orders_recovery_from_log,
        orders_deletion_sync,
    ),
    "operations": (
        recent_run_steps,
        run_step_history,
        run_audit_summary,
        source_freshness,
    ),
    "trips": (
        trip_band_summary,
        trip_features,
        daily_trip_summary,
        holiday_trip_effect,
        trips_per_holiday,
        top_fares_per_day,
        trip_fare_sequence,
        first_last_trip_per_day,
        trip_column_profile,
        approx_fare_percentiles,
        fare_model_check,
        trips_format_conversion,
        trips_partitioned_layout,
        trips_compaction,
        trips_update_delete_merge,
        trips_version_history,
        trips_silver,
        trips_medallion_gold,
        trips_gold_airport,
        catalog_publish_readback,
    ),
    "streaming": (
        stream_poll_health,
        stream_daily_sales,
        stream_trips_to_table,
        stream_hourly_zone_trips,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
