"""Registry of batch and streaming jobs, keyed by CLI name."""

from cuadre.loading import (
    accounts,
    card_ledger,
    declared_tables,
    engagements,
    gate,
    product_files,
    sequences,
)
from cuadre.maintenance import (
    clustering,
    company_buckets,
    deferrals,
    keys,
    postings,
    updates,
)
from cuadre.models import fee_forecast, late_returns, rent, segments
from cuadre.parameters import Job
from cuadre.plans import (
    batch_load,
    close,
    readings,
    rebuilds,
    refresh,
    report_run,
    tuning,
)
from cuadre.quality import integrity, payroll, profiles, records, values
from cuadre.reports.cards import (
    advances,
    allocation,
    arrears,
    credit,
    holders,
    instalments,
    interest,
    settlement,
    statements,
)
from cuadre.reports.consulting import companies, estimates, fees, pay, salaries, sectors
from cuadre.reports.group import overlaps
from cuadre.reports.library import fines, stock
from cuadre.reports.rental import agents, branches, properties, tenants
from cuadre.reports.retail import customers, invoices, products, sellers
from cuadre.reports.staff import bonuses, directory, hierarchy, payslips, tickets
from cuadre.streaming.engagements import LatestEngagements, LineIntake, SectorFees
from cuadre.streaming.job import StreamJob
from cuadre.streaming.loans import FineLedger, OpenLoans
from cuadre.streaming.sales import CashierTotals

_JOBS = (
    customers.customer_credit_status,
    invoices.invoice_analysis,
    invoices.receivables_aging,
    invoices.invoice_line_totals,
    invoices.export_sorted_invoices,
    products.product_stock_alerts,
    products.product_families,
    products.substitute_in_stock,
    sellers.seller_monthly_pay,
    credit.credit_increase_candidates,
    credit.customer_credit_exposure,
    holders.recent_customers,
    instalments.card_instalment_schedule,
    advances.cash_advance_levy,
    arrears.overdue_instalments,
    arrears.delinquency_roll_rates,
    statements.card_statements,
    interest.card_interest_accrual,
    allocation.payment_allocation,
    settlement.reconcile_card_plans,
    settlement.card_payoff_quotes,
    agents.agent_rental_earnings,
    branches.salary_by_category_branch,
    branches.staff_by_branch_age,
    branches.branch_payroll_summary,
    properties.rent_by_property_type,
    properties.rental_occupancy,
    tenants.customer_income_bands,
    bonuses.worker_bonuses,
    bonuses.education_raises,
    directory.worker_directory,
    directory.surname_lookup,
    directory.surname_lookup_ignore_case,
    hierarchy.supervisor_chain,
    hierarchy.team_payroll,
    payslips.net_payslip,
    tickets.cashier_sales,
    tickets.ticket_bonus_statement,
    tickets.ticket_bonus_display,
    fines.late_return_fines,
    fines.late_return_fines_display,
    fines.student_fine_balance,
    stock.book_stock_control,
    stock.book_stock_history,
    companies.advised_company_tiers,
    companies.company_tier_changes,
    companies.company_peak_load,
    companies.top_professionals_by_company,
    companies.fees_above_company_mean,
    estimates.approx_active_professionals,
    estimates.approx_fee_quantiles,
    estimates.sampled_fee_statistics,
    fees.monthly_fee_summary,
    fees.fee_summary_backfill,
    pay.professional_pay_statement,
    pay.monthly_allowances,
    salaries.fee_salary_snapshot,
    salaries.salary_adjustment,
    salaries.compound_salary_adjustments,
    sectors.cross_sector_professionals,
    sectors.sector_fee_matrix,
    sectors.sector_overlap,
    overlaps.shared_customers,
    card_ledger.load_card_ledger,
    declared_tables.load_with_defaults,
    declared_tables.add_column_and_append,
    engagements.load_engagements,
    engagements.load_with_constraints,
    engagements.upsert_engagements,
    gate.gated_reload,
    product_files.load_product_files,
    sequences.append_with_sequence,
    accounts.book_to_accounts,
    clustering.cluster_engagements,
    clustering.cluster_loans,
    company_buckets.append_to_buckets,
    keys.assign_sequence,
    keys.dedupe_loans,
    postings.post_payments,
    postings.reverse_posted_run,
    deferrals.defer_instalments,
    updates.relink_products,
    updates.view_follows_table,
    integrity.check_primary_keys,
    integrity.check_foreign_keys,
    integrity.check_loan_copies,
    payroll.check_band_coverage,
    payroll.check_status_history,
    profiles.profile_tables,
    profiles.approx_profile_tables,
    profiles.approx_heavy_keys,
    records.check_invoice_totals,
    records.check_double_lending,
    records.check_duplicate_companies,
    values.check_not_null,
    values.check_rules,
    values.check_capacity,
    batch_load.load_deliveries,
    batch_load.resume_batch_load,
    close.consulting_close,
    rebuilds.rebuild_consulting_schema,
    rebuilds.rebuild_staff_schema,
    rebuilds.rebuild_customer_schemas,
    refresh.warehouse_refresh,
    report_run.run_reports,
    readings.views_follow_calendar,
    tuning.tune_reports,
    tuning.gather_statistics,
    tuning.loans_with_students,
    fee_forecast.sector_fee_forecast,
    late_returns.late_return_risk,
    rent.rent_estimate,
    segments.customer_segments,
)
_STREAMS = (
    LineIntake,
    LatestEngagements,
    SectorFees,
    CashierTotals,
    OpenLoans,
    FineLedger,
)

JOBS: dict[str, Job] = {job.__name__: job for job in _JOBS}
STREAMS: dict[str, type[StreamJob]] = {stream.name: stream for stream in _STREAMS}
