"""Job registry. Use ``from shelftally.jobs import kpis_by_bu`` or look up ``JOBS[name]``."""

from shelftally.plans.estimates.sketches import (
    approx_distinct_buyers,
    approx_heavy_keys,
    approx_spend_quantiles,
)
from shelftally.plans.insights.baskets import frequent_category_sets
from shelftally.plans.insights.gaps import activation_gap_list, focus_assortment_gaps
from shelftally.plans.insights.groups import barcode_families, chain_roots
from shelftally.plans.insights.loyalty import activation_streaks, coverage_movement
from shelftally.plans.insights.prices import unit_price_outliers
from shelftally.plans.insights.revenue import (
    category_growth,
    chain_abc_classes,
    invoicing_gap_by_seller,
    top_products_per_bu,
)
from shelftally.plans.kpis.assortment import numeric_assortment, weighted_assortment
from shelftally.plans.kpis.comparison import compare_with_manufacturer_figures
from shelftally.plans.kpis.consolidation import (
    consolidate_store_bu,
    item_activation,
    rolling_bimester,
    unpivot_values,
)
from shelftally.plans.kpis.coverage import (
    coverage_rule_variants,
    numeric_coverage,
    weighted_coverage,
)
from shelftally.plans.kpis.dashboard import kpis_by_bu, kpis_by_store_class
from shelftally.plans.kpis.programme import (
    expand_store_bus,
    programme_sales,
    revenue_exclusion_bridge,
)
from shelftally.plans.kpis.publishing import export_kpi_workbooks, publish_kpi_tables
from shelftally.plans.kpis.rescoring import rescore_closed_months
from shelftally.plans.kpis.revenue import revenue_ytd, wholesale_revenue_split
from shelftally.plans.kpis.sales_force import kpis_by_sales_force, sales_force_breakdown
from shelftally.plans.kpis.scorecard import target_scorecard
from shelftally.plans.models.activation import predict_activation
from shelftally.plans.models.forecast import forecast_category_revenue
from shelftally.plans.models.recommendations import recommend_categories
from shelftally.plans.models.segments import cluster_stores
from shelftally.plans.models.store_class import infer_store_class
from shelftally.plans.quality.cells import (
    coercion_loss_audit,
    quarantine_sales_lines,
    typed_sales,
)
from shelftally.plans.quality.keys import (
    duplicate_key_inflation,
    product_code_conflicts,
    repair_join_keys,
    suggest_store_matches,
)
from shelftally.plans.quality.mismatches import (
    idle_stores,
    unlisted_barcodes,
    unregistered_buyers,
    unsold_products,
)
from shelftally.plans.reconciliation.detail import (
    publish_targets,
    reconciliation_detail,
)
from shelftally.plans.reconciliation.export import export_detail_workbooks
from shelftally.plans.reconciliation.inspection import (
    audit_sample,
    reconciliation_flag_summary,
)
from shelftally.plans.reconciliation.products import (
    first_threshold_per_bu,
    product_base,
)
from shelftally.plans.reconciliation.splits import (
    split_sales_by_catalog,
    split_sales_by_store,
)
from shelftally.plans.upkeep.base import refresh_consolidated_base
from shelftally.plans.upkeep.editions import (
    revenue_as_registered,
    store_history,
    upsert_store_master,
)
from shelftally.plans.upkeep.resends import merge_sales_resends
from shelftally.plans.upkeep.restating import restate_kpis_after_corrections
from shelftally.plans.workbooks.editions import diff_workbook_editions
from shelftally.plans.workbooks.folders import (
    export_folder_workbooks,
    reconcile_workbook_folders,
)
from shelftally.plans.workbooks.head_office import kpis_from_workbooks
from shelftally.plans.workbooks.office_kpis import publish_office_kpi_tables
from shelftally.plans.workbooks.reruns import (
    rerun_changed_folders,
    update_changed_folders,
)
from shelftally.plans.workbooks.scorecards import office_scorecards
from shelftally.plans.workbooks.selection import select_input_files
from shelftally.plans.workbooks.staging import (
    stack_catalog_files,
    stack_sales_sheets,
    stack_store_sheets,
    stage_workbook_inputs,
)
from shelftally.plans.workbooks.validation import (
    decode_workbook_cells,
    normalize_headers,
    validate_workbook_folders,
)
from shelftally.streaming.activation import (
    stream_activation_alerts,
    stream_bimester_coverage,
)
from shelftally.streaming.resends import stream_resend_upserts
from shelftally.streaming.sales import (
    stream_flag_sales,
    stream_late_arrivals,
    stream_monthly_revenue,
)
from shelftally.streaming.workbooks import stream_workbook_sales

JOBS_BY_AREA = {
    "Workbooks": (
        reconcile_workbook_folders,
        export_folder_workbooks,
        office_scorecards,
        publish_office_kpi_tables,
        kpis_from_workbooks,
        update_changed_folders,
        rerun_changed_folders,
        select_input_files,
        stack_sales_sheets,
        stack_store_sheets,
        stack_catalog_files,
        stage_workbook_inputs,
        decode_workbook_cells,
        normalize_headers,
        validate_workbook_folders,
        diff_workbook_editions,
    ),
    "Reconciliation": (
        reconciliation_detail,
        publish_targets,
        export_detail_workbooks,
        reconciliation_flag_summary,
        audit_sample,
        product_base,
        first_threshold_per_bu,
        split_sales_by_catalog,
        split_sales_by_store,
    ),
    "Data quality": (
        typed_sales,
        coercion_loss_audit,
        quarantine_sales_lines,
        duplicate_key_inflation,
        repair_join_keys,
        suggest_store_matches,
        product_code_conflicts,
        unlisted_barcodes,
        unregistered_buyers,
        unsold_products,
        idle_stores,
    ),
    "KPIs": (
        weighted_assortment,
        numeric_assortment,
        unpivot_values,
        consolidate_store_bu,
        rolling_bimester,
        item_activation,
        weighted_coverage,
        numeric_coverage,
        coverage_rule_variants,
        kpis_by_bu,
        kpis_by_store_class,
        publish_kpi_tables,
        export_kpi_workbooks,
        expand_store_bus,
        programme_sales,
        revenue_exclusion_bridge,
        revenue_ytd,
        wholesale_revenue_split,
        sales_force_breakdown,
        kpis_by_sales_force,
        target_scorecard,
        rescore_closed_months,
        compare_with_manufacturer_figures,
    ),
    "Insights": (
        frequent_category_sets,
        activation_gap_list,
        focus_assortment_gaps,
        barcode_families,
        chain_roots,
        coverage_movement,
        activation_streaks,
        unit_price_outliers,
        top_products_per_bu,
        chain_abc_classes,
        invoicing_gap_by_seller,
        category_growth,
    ),
    "Upkeep": (
        upsert_store_master,
        store_history,
        revenue_as_registered,
        merge_sales_resends,
        refresh_consolidated_base,
        restate_kpis_after_corrections,
    ),
    "Streaming": (
        stream_activation_alerts,
        stream_bimester_coverage,
        stream_resend_upserts,
        stream_flag_sales,
        stream_monthly_revenue,
        stream_late_arrivals,
        stream_workbook_sales,
    ),
    "Estimates": (
        approx_distinct_buyers,
        approx_spend_quantiles,
        approx_heavy_keys,
    ),
    "Models": (
        predict_activation,
        forecast_category_revenue,
        cluster_stores,
        recommend_categories,
        infer_store_class,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
