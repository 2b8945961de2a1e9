"""Registry of jobs callable as ``job(spark, data)``, indexed by category and by name."""

from fieldrx.plans.audits import inputs, masking, privacy, totals
from fieldrx.plans.call_plan import planning
from fieldrx.plans.call_plan import reports as call_plan_reports
from fieldrx.plans.calls import log, network, response
from fieldrx.plans.identity import records, zips
from fieldrx.plans.market import areas as market_areas
from fieldrx.plans.market import dynamics, rankings, shifts, sketches, workload
from fieldrx.plans.models import (
    call_effects,
    forecast,
    outcomes,
    profiles,
    trial,
    uplift,
)
from fieldrx.plans.publishing import (
    call_plan_run,
    exports,
    feeds,
    outbox,
    reissue,
    writer_run,
)
from fieldrx.plans.upkeep import closing, ingest, mart, master
from fieldrx.plans.writers import areas, detail, reports, steps

JOB_GROUPS = {
    "Weekly runs and their outputs": (
        writer_run.weekly_writer_run,
        feeds.feeds_to_reports_run,
        writer_run.sunset_workbooks,
        reissue.reissue_after_opt_outs,
        writer_run.scoped_trial_run,
        writer_run.render_workbooks,
        call_plan_run.publish_call_plan,
        call_plan_run.weekly_call_plan_run,
        exports.area_reports,
        exports.spreadsheet_text_export,
        outbox.writer_outbox,
        outbox.redirected_outbox,
        outbox.current_roster_recipients,
        outbox.recipient_precedence,
    ),
    "Writer reports": (
        reports.region_report,
        reports.district_report,
        reports.territory_report,
        reports.national_writer_report,
        reports.strict_privacy_writer_report,
        reports.new_this_week_report,
        reports.sunset_report,
    ),
    "The steps behind the writer reports": (
        detail.ranked_detail,
        detail.call_counts,
        closing.weekly_roll_forward,
        mart.prescriber_mart,
        detail.labelled_month_volumes,
        areas.area_hierarchy,
        areas.workbook_sheets,
        steps.listing_reasons,
        steps.trailing_totals,
        steps.volume_trends,
        steps.monthly_volumes,
        steps.prescriber_alignment,
        steps.prescriber_addresses,
    ),
    "Call plan": (
        call_plan_reports.call_plan_report,
        call_plan_reports.call_plan_area_reports,
        call_plan_reports.strict_privacy_call_plan,
        call_plan_reports.recent_rx_summary,
        planning.call_plan_refresh,
        planning.call_plan_reach,
        planning.off_plan_opportunities,
        planning.sales_force_overlap,
    ),
    "Rosters and master data": (
        ingest.roster_workbook_ingest,
        master.prescriber_history,
        records.prescriber_identity_clusters,
        records.similar_prescriber_records,
        zips.unaligned_zip_proposals,
        zips.proposed_territory_gains,
    ),
    "Audits": (
        inputs.source_integrity_audit,
        inputs.plan_master_audit,
        privacy.missed_opt_outs,
        masking.masked_volume_bounds,
        masking.masking_exposure,
        masking.share_disclosure,
        totals.reporting_period_totals,
        totals.report_reconciliation,
        totals.late_data_restatement,
        closing.volume_bridge,
        totals.weekly_volume_alerts,
    ),
    "Market": (
        market_areas.area_scorecard,
        market_areas.product_share_by_month,
        market_areas.point_in_time_credit,
        rankings.top_writers,
        rankings.rank_history_backfill,
        rankings.market_deciles,
        dynamics.trend_transitions,
        shifts.volume_change_points,
        shifts.change_point_quality,
        shifts.trend_evidence,
        dynamics.product_switching,
        dynamics.new_writer_retention,
        dynamics.lapsed_writers,
        workload.territory_rebalance,
        sketches.approx_writer_counts,
        sketches.approx_volume_percentiles,
        sketches.approx_heavy_prescribers,
    ),
    "Calls": (
        response.last_call_before_adoption,
        response.call_response_windows,
        log.detail_topic_mix,
        log.duplicate_calls,
        log.call_account_matching,
        network.call_chain_roots,
        network.peer_influence,
    ),
    "Models": (
        outcomes.adoption_propensity,
        outcomes.lapse_risk,
        forecast.territory_volume_forecast,
        profiles.prescriber_segments,
        profiles.lookalike_targets,
        call_effects.call_response_model,
        uplift.call_uplift,
        uplift.call_allocation,
        trial.call_trial_effects,
        trial.uplift_qini,
    ),
}

JOBS = {job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs}
