"""Job registry and the reference SQL queries that define each job's expected result."""

from pathlib import Path

from shiftledger.plans.audit.history import (
    audit_field_changes,
    order_version_history,
    orders_as_of,
    recent_changes,
    recent_order_changes,
)
from shiftledger.plans.audit.integrity import audit_chain_check, audit_snapshot_diff
from shiftledger.plans.billing.coverage import (
    double_billed_orders,
    invoices_against_timesheets,
    unbilled_work,
)
from shiftledger.plans.billing.invoices import (
    latest_invoice_detail,
    recent_invoices,
    recompute_invoice_totals,
    reconcile_invoices,
    reconcile_latest_invoice,
)
from shiftledger.plans.billing.invoicing import (
    close_billing_cycle,
    fortnight_billing_run,
    generate_invoices,
)
from shiftledger.plans.billing.manual_lines import add_invoice_lines
from shiftledger.plans.billing.revenue import (
    billable_hours_monthly,
    billing_rounding_gap,
    latest_billable_months,
    reprice_at_logged_rate,
    revenue_rollup,
)
from shiftledger.plans.billing.summary import merge_late_hours
from shiftledger.plans.feed.application import apply_request_feed
from shiftledger.plans.insights.anomalies import score_unusual_timesheets
from shiftledger.plans.insights.estimates import (
    approx_booking_delay,
    approx_busiest_orders,
    approx_workers_per_client,
)
from shiftledger.plans.insights.forecast import forecast_weekly_hours
from shiftledger.plans.insights.predictions import (
    predict_hourly_rate,
    predict_order_cancellation,
)
from shiftledger.plans.operations.code_lists import revise_code_lists
from shiftledger.plans.operations.controls import control_runbook, table_counts
from shiftledger.plans.operations.loading import export_database, load_database
from shiftledger.plans.operations.lookups import serve_key_lookups, timesheet_totals
from shiftledger.plans.operations.publishing import publish_role_extracts, report_pack
from shiftledger.plans.operations.release import release_database
from shiftledger.plans.operations.views import sql_client_overview
from shiftledger.plans.orders.amendments import amend_orders
from shiftledger.plans.orders.deletion import delete_orders
from shiftledger.plans.orders.intake import create_orders
from shiftledger.plans.orders.reports import (
    fillable_orders,
    order_coverage_gaps,
    order_fill_rate,
    orders_without_live_assignments,
    recently_modified_orders,
    top_fill_rate,
    unstaffed_orders,
)
from shiftledger.plans.orders.status_refresh import (
    apply_status_refresh,
    preview_status_refresh,
)
from shiftledger.plans.people.duplicates import duplicate_person_clusters
from shiftledger.plans.people.privacy import (
    anonymize_expired_persons,
    hash_identifiers,
    mask_person_contacts,
    pseudonymize_persons,
    recent_persons_masked,
)
from shiftledger.plans.people.records import export_person_records
from shiftledger.plans.people.registration import (
    onboard_employees,
    register_clients,
    upsert_persons,
)
from shiftledger.plans.quality.checks import (
    check_foreign_keys,
    check_request_columns,
    check_rules,
    check_stored_columns,
    check_unique_keys,
)
from shiftledger.plans.quality.text_keys import collation_conflicts
from shiftledger.plans.staffing.admission import admit_assignments, staffing_cycle
from shiftledger.plans.staffing.overlaps import (
    assignment_overlap_guard,
    overlapping_assignments,
    resolve_overlaps,
)
from shiftledger.plans.staffing.proposals import propose_staffing
from shiftledger.plans.staffing.roster import (
    active_assignments,
    employee_utilization_monthly,
    latest_active_assignments,
    sample_assignment_per_employee,
)
from shiftledger.plans.staffing.status_changes import set_assignment_status
from shiftledger.plans.timesheets.booking import (
    book_timesheet_lines,
    gate_booking_batches,
    submit_timesheets,
)
from shiftledger.plans.timesheets.controls import (
    check_line_consistency,
    daily_hours_over_cap,
    duplicate_bookings,
    unlinked_timesheet_lines,
)
from shiftledger.plans.timesheets.layout import store_lines_by_month
from shiftledger.plans.timesheets.payroll import (
    payroll_hours_monthly,
    top_employees_by_hours,
)
from shiftledger.plans.timesheets.relinking import relink_timesheet_lines
from shiftledger.streaming.assignments import stream_assignment_lifecycle
from shiftledger.streaming.bookings import stream_match_bookings
from shiftledger.streaming.orders import stream_order_lifecycle
from shiftledger.streaming.requests import (
    stream_admit_assignments,
    stream_order_audit,
    stream_validate_bookings,
)
from shiftledger.streaming.summaries import (
    stream_billable_hours,
    stream_filled_orders,
    stream_order_replica,
)

_ALL = (
    # Orders and fill rates
    amend_orders,
    delete_orders,
    create_orders,
    order_fill_rate,
    top_fill_rate,
    fillable_orders,
    unstaffed_orders,
    orders_without_live_assignments,
    recently_modified_orders,
    order_coverage_gaps,
    preview_status_refresh,
    apply_status_refresh,
    # Assignments and double-booking checks
    admit_assignments,
    staffing_cycle,
    overlapping_assignments,
    assignment_overlap_guard,
    resolve_overlaps,
    propose_staffing,
    active_assignments,
    latest_active_assignments,
    sample_assignment_per_employee,
    employee_utilization_monthly,
    set_assignment_status,
    # Timesheet booking, validation and aggregation
    submit_timesheets,
    book_timesheet_lines,
    gate_booking_batches,
    unlinked_timesheet_lines,
    check_line_consistency,
    daily_hours_over_cap,
    duplicate_bookings,
    store_lines_by_month,
    top_employees_by_hours,
    payroll_hours_monthly,
    relink_timesheet_lines,
    # Revenue, invoicing and invoice reconciliation
    invoices_against_timesheets,
    unbilled_work,
    double_billed_orders,
    recent_invoices,
    latest_invoice_detail,
    reconcile_invoices,
    reconcile_latest_invoice,
    recompute_invoice_totals,
    generate_invoices,
    fortnight_billing_run,
    close_billing_cycle,
    billable_hours_monthly,
    latest_billable_months,
    revenue_rollup,
    billing_rounding_gap,
    reprice_at_logged_rate,
    merge_late_hours,
    add_invoice_lines,
    # Order audit trail
    recent_order_changes,
    recent_changes,
    orders_as_of,
    order_version_history,
    audit_field_changes,
    audit_chain_check,
    audit_snapshot_diff,
    # Registrations and personal data
    duplicate_person_clusters,
    recent_persons_masked,
    mask_person_contacts,
    hash_identifiers,
    pseudonymize_persons,
    anonymize_expired_persons,
    register_clients,
    onboard_employees,
    upsert_persons,
    export_person_records,
    # Constraint checks
    check_rules,
    check_stored_columns,
    check_request_columns,
    check_foreign_keys,
    check_unique_keys,
    collation_conflicts,
    # Mixed request feed, applied in call order
    apply_request_feed,
    # Database loading, validation and publishing
    table_counts,
    control_runbook,
    load_database,
    export_database,
    report_pack,
    publish_role_extracts,
    sql_client_overview,
    revise_code_lists,
    release_database,
    serve_key_lookups,
    timesheet_totals,
    # Approximate aggregations and ML models
    score_unusual_timesheets,
    approx_workers_per_client,
    approx_booking_delay,
    approx_busiest_orders,
    forecast_weekly_hours,
    predict_hourly_rate,
    predict_order_cancellation,
    # Streaming jobs
    stream_validate_bookings,
    stream_admit_assignments,
    stream_order_audit,
    stream_assignment_lifecycle,
    stream_match_bookings,
    stream_order_lifecycle,
    stream_billable_hours,
    stream_order_replica,
    stream_filled_orders,
)

JOBS = {job.__name__: job for job in _ALL}


def reference_queries() -> dict[str, str]:
    """Return the DuckDB reference queries by job name. They favor clarity over scalability."""
    sql_files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sql_files
        if path.stem in JOBS
    }
