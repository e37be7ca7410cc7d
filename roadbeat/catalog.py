"""Registry of the jobs exposed by the CLI, by category. Each reads a directory of input tables."""

from roadbeat.plans.congestion.incidents import (
    congestion_episodes,
    unusually_slow_readings,
)
from roadbeat.plans.congestion.service_levels import (
    district_flow_density,
    district_travel_reliability,
)
from roadbeat.plans.congestion.speeds import (
    district_congestion_index,
    district_speed_bands,
    site_speed_percentiles,
)
from roadbeat.plans.core.end_to_end import run_files_to_reports
from roadbeat.plans.core.enrich import enrich_readings
from roadbeat.plans.core.ingest import ingest_monthly_files, resume_stopped_ingest
from roadbeat.plans.core.publish import (
    publish_detail_by_month,
    publish_reports,
    report_district_month_means,
    report_location_counts,
    report_overall_month_means,
    report_site_hour_means,
)
from roadbeat.plans.core.sites import build_site_dimension
from roadbeat.plans.corrections.delays import update_feed_delays
from roadbeat.plans.corrections.reenrich import reenrich_changed_sites
from roadbeat.plans.corrections.refresh import refresh_district_report
from roadbeat.plans.corrections.reload import reload_reissued_months
from roadbeat.plans.corrections.repeats import (
    consolidate_site_hours,
    deduplicate_readings,
)
from roadbeat.plans.corrections.upsert import (
    restate_report_after_updates,
    upsert_reading_updates,
)
from roadbeat.plans.dashboard.districts import (
    dashboard_cube,
    district_daily_trend,
    district_month_ranking,
    district_week_profile,
    district_year_over_year,
    hour_of_day_by_year,
)
from roadbeat.plans.dashboard.maps import (
    export_site_geojson,
    map_tile_pyramid,
    traffic_hot_spots,
)
from roadbeat.plans.dashboard.sites import (
    busiest_and_quietest_sites,
    same_site_year_change,
    site_peak_hours,
)
from roadbeat.plans.geocoding.districts import (
    districts_from_later_results,
    match_districts_folded,
    parse_addresses,
)
from roadbeat.plans.geocoding.doubts import (
    doubtful_site_districts,
    site_usual_positions,
)
from roadbeat.plans.geocoding.history import (
    locate_readings_as_of,
    merge_geocode_updates,
    site_address_history,
)
from roadbeat.plans.geocoding.register import reverse_geocode_nearest
from roadbeat.plans.geocoding.service import sites_to_geocode
from roadbeat.plans.loading.audit import audit_loaded_files, audit_monthly_files
from roadbeat.plans.loading.by_header import ingest_by_header_names
from roadbeat.plans.loading.compact import compact_stored_readings
from roadbeat.plans.loading.load_log import log_month_loads
from roadbeat.plans.loading.strict import quarantine_bad_lines
from roadbeat.plans.models.city_index import (
    city_traffic_index,
    site_annual_daily_traffic,
)
from roadbeat.plans.models.forecasts import (
    forecast_site_volume,
    predict_next_hour_congestion,
)
from roadbeat.plans.models.profiles import cluster_site_profiles, similar_sites
from roadbeat.plans.models.shifts import detect_traffic_shifts
from roadbeat.plans.models.speeds import impute_missing_speeds, site_speed_volume_fit
from roadbeat.plans.network.correlation import neighbour_speed_correlation
from roadbeat.plans.network.jams import (
    congested_zones,
    recurring_bottlenecks,
    track_jams,
)
from roadbeat.plans.network.routes import (
    rush_hour_reach,
    spread_districts_to_neighbours,
)
from roadbeat.plans.quality.continuity import (
    fill_short_gaps,
    site_month_coverage,
    site_outages,
    stuck_detectors,
)
from roadbeat.plans.quality.curate import curate_readings
from roadbeat.plans.quality.profile import profile_reading_columns, site_centroids
from roadbeat.plans.quality.reconcile import (
    reconcile_month_counts,
    site_enrichment_outcomes,
)
from roadbeat.plans.quality.repair import repair_geohashes, repair_swapped_speeds
from roadbeat.plans.quality.validate import validate_readings
from roadbeat.plans.summaries.activity import approx_active_sites
from roadbeat.plans.summaries.districts import (
    approx_heavy_sites,
    approx_speed_quantiles,
    sample_detail_rows,
)
from roadbeat.streaming.ingest import stream_ingest_files
from roadbeat.streaming.readings import (
    stream_congestion_alerts,
    stream_district_month_means,
    stream_site_registry,
)
from roadbeat.streaming.updates import (
    stream_enrich_updates,
    stream_site_status,
    stream_sliding_area_speed,
    stream_upsert_readings,
)

JOBS_BY_CATEGORY = {
    "Main line": (
        ingest_monthly_files,
        enrich_readings,
        publish_reports,
        run_files_to_reports,
        build_site_dimension,
        publish_detail_by_month,
        report_site_hour_means,
        report_district_month_means,
        report_overall_month_means,
        report_location_counts,
        resume_stopped_ingest,
    ),
    "Loading": (
        quarantine_bad_lines,
        ingest_by_header_names,
        audit_monthly_files,
        audit_loaded_files,
        log_month_loads,
        compact_stored_readings,
    ),
    "Corrections": (
        reload_reissued_months,
        upsert_reading_updates,
        deduplicate_readings,
        consolidate_site_hours,
        refresh_district_report,
        restate_report_after_updates,
        update_feed_delays,
        reenrich_changed_sites,
    ),
    "Geocoding": (
        sites_to_geocode,
        reverse_geocode_nearest,
        merge_geocode_updates,
        site_address_history,
        locate_readings_as_of,
        match_districts_folded,
        districts_from_later_results,
        parse_addresses,
        site_usual_positions,
        doubtful_site_districts,
    ),
    "Data quality": (
        site_centroids,
        site_enrichment_outcomes,
        reconcile_month_counts,
        profile_reading_columns,
        validate_readings,
        repair_swapped_speeds,
        repair_geohashes,
        curate_readings,
        site_month_coverage,
        site_outages,
        stuck_detectors,
        fill_short_gaps,
    ),
    "Dashboard": (
        dashboard_cube,
        hour_of_day_by_year,
        district_year_over_year,
        same_site_year_change,
        district_week_profile,
        district_daily_trend,
        district_month_ranking,
        busiest_and_quietest_sites,
        site_peak_hours,
        map_tile_pyramid,
        traffic_hot_spots,
        export_site_geojson,
    ),
    "Congestion": (
        site_speed_percentiles,
        district_speed_bands,
        district_congestion_index,
        congestion_episodes,
        unusually_slow_readings,
        district_travel_reliability,
        district_flow_density,
    ),
    "Road network": (
        neighbour_speed_correlation,
        congested_zones,
        track_jams,
        recurring_bottlenecks,
        spread_districts_to_neighbours,
        rush_hour_reach,
    ),
    "Summaries": (
        approx_active_sites,
        approx_speed_quantiles,
        approx_heavy_sites,
        sample_detail_rows,
    ),
    "Models": (
        similar_sites,
        cluster_site_profiles,
        site_speed_volume_fit,
        forecast_site_volume,
        predict_next_hour_congestion,
        impute_missing_speeds,
        detect_traffic_shifts,
        city_traffic_index,
        site_annual_daily_traffic,
    ),
    "Streaming": (
        stream_ingest_files,
        stream_site_registry,
        stream_enrich_updates,
        stream_district_month_means,
        stream_upsert_readings,
        stream_site_status,
        stream_sliding_area_speed,
        stream_congestion_alerts,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs}
