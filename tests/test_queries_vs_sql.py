"""Every query with reference SQL returns the same multiset of rows as DuckDB
running that SQL over the same tables."""

import pytest

from taskscope.jobs import (
    cases, events, exports, history, inbox, inbox_views, inventory, items, outputs, streams, tasks, variables,
)
from tests.helpers import assert_same, duck

CASES = [
    (inbox.task_inbox, inbox.TASK_INBOX_SQL),
    (inbox.task_inbox_page, inbox.TASK_INBOX_PAGE_SQL),
    (inbox.task_with_audit, inbox.TASK_WITH_AUDIT_SQL),
    (inbox.task_with_sla, inbox.TASK_WITH_SLA_SQL),
    (inbox.task_with_latest_sla, inbox.TASK_WITH_LATEST_SLA_SQL),
    (inbox.task_with_variables, inbox.TASK_WITH_VARIABLES_SQL),
    (inbox.task_with_process_variables, inbox.TASK_WITH_PROCESS_VARIABLES_SQL),
    (inbox.potential_owners_list, inbox.POTENTIAL_OWNERS_LIST_SQL),
    (inbox.task_variables_wide, inbox.TASK_VARIABLES_WIDE_SQL),
    (inbox.process_variables_wide, inbox.PROCESS_VARIABLES_WIDE_SQL),
    (inbox_views.filter_equals_status, inbox_views.FILTER_EQUALS_STATUS_SQL),
    (inbox_views.filter_in_facility, inbox_views.FILTER_IN_FACILITY_SQL),
    (inbox_views.filter_like_description, inbox_views.FILTER_LIKE_DESCRIPTION_SQL),
    (inbox_views.filter_greater_than_due, inbox_views.FILTER_GREATER_THAN_DUE_SQL),
    (inbox_views.filter_common_operators, inbox_views.FILTER_COMMON_OPERATORS_SQL),
    (inbox_views.filter_nested_groups, inbox_views.FILTER_NESTED_GROUPS_SQL),
    (inbox_views.filter_nested_groups_stated, inbox_views.FILTER_NESTED_GROUPS_STATED_SQL),
    (inbox_views.active_tasks_for_owner, inbox_views.ACTIVE_TASKS_FOR_OWNER_SQL),
    (inbox_views.sort_by_column, inbox_views.SORT_BY_COLUMN_SQL),
    (inbox_views.paginate_inbox, inbox_views.PAGINATE_INBOX_SQL),
    (inbox_views.declared_type_projection, inbox_views.DECLARED_TYPE_PROJECTION_SQL),
    (events.task_event_feed, events.TASK_EVENT_FEED_SQL),
    (events.task_event_feed_latest, events.TASK_EVENT_FEED_LATEST_SQL),
    (events.user_event_feed_page, events.USER_EVENT_FEED_PAGE_SQL),
    (events.latest_events_by_user, events.LATEST_EVENTS_BY_USER_SQL),
    (events.epoch_millis, events.EPOCH_MILLIS_SQL),
    (events.task_cycle_times, events.TASK_CYCLE_TIMES_SQL),
    (events.request_id_changes, events.REQUEST_ID_CHANGES_SQL),
    (events.task_handoffs, events.TASK_HANDOFFS_SQL),
    (events.daily_task_throughput, events.DAILY_TASK_THROUGHPUT_SQL),
    (variables.latest_task_variable, variables.LATEST_TASK_VARIABLE_SQL),
    (variables.latest_process_variable, variables.LATEST_PROCESS_VARIABLE_SQL),
    (variables.latest_process_variable_rows, variables.LATEST_PROCESS_VARIABLE_ROWS_SQL),
    (variables.latest_process_variable_page, variables.LATEST_PROCESS_VARIABLE_PAGE_SQL),
    (variables.dedupe_variable_log, variables.DEDUPE_VARIABLE_LOG_SQL),
    (variables.process_stage_counts, variables.PROCESS_STAGE_COUNTS_SQL),
    (variables.merge_latest_task_variables, variables.MERGE_LATEST_TASK_VARIABLES_SQL),
    (tasks.task_details, tasks.TASK_DETAILS_SQL),
    (tasks.skip_tasks, tasks.SKIP_TASKS_SQL),
    (tasks.active_process_instances, tasks.ACTIVE_PROCESS_INSTANCES_SQL),
    (tasks.owner_workload, tasks.OWNER_WORKLOAD_SQL),
    (tasks.overdue_tasks, tasks.OVERDUE_TASKS_SQL),
    (tasks.task_status_counts_by_container, tasks.TASK_STATUS_COUNTS_BY_CONTAINER_SQL),
    (tasks.node_sla_breaches, tasks.NODE_SLA_BREACHES_SQL),
    (tasks.process_duration_by_definition, tasks.PROCESS_DURATION_BY_DEFINITION_SQL),
    (tasks.sla_compliance_by_node, tasks.SLA_COMPLIANCE_BY_NODE_SQL),
    (tasks.stale_claimed_tasks, tasks.STALE_CLAIMED_TASKS_SQL),
    (tasks.sla_at_risk_tasks, tasks.SLA_AT_RISK_TASKS_SQL),
    (items.load_work_item_items, items.LOAD_WORK_ITEM_ITEMS_SQL),
    (items.items_loader_results, items.ITEMS_LOADER_RESULTS_SQL),
    (items.json_item_count, items.JSON_ITEM_COUNT_SQL),
    (items.work_item_enrich, items.WORK_ITEM_ENRICH_SQL),
    (inventory.inventory_flatten, inventory.INVENTORY_FLATTEN_SQL),
    (inventory.current_fleet_inventory, inventory.CURRENT_FLEET_INVENTORY_SQL),
    (inventory.deployed_version, inventory.DEPLOYED_VERSION_SQL),
    (inventory.release_plan, inventory.RELEASE_PLAN_SQL),
    (inventory.bootstrap_plan, inventory.BOOTSTRAP_PLAN_SQL),
    (inventory.container_drift, inventory.CONTAINER_DRIFT_SQL),
    (inventory.replica_version_skew, inventory.REPLICA_VERSION_SKEW_SQL),
    (inventory.release_keys, inventory.RELEASE_KEYS_SQL),
    (inventory.container_coverage, inventory.CONTAINER_COVERAGE_SQL),
    (inventory.release_impact, inventory.RELEASE_IMPACT_SQL),
    (history.container_peak_load, history.CONTAINER_PEAK_LOAD_SQL),
    (tasks.request_overview, tasks.REQUEST_OVERVIEW_SQL),
    (exports.export_change_log, exports.EXPORT_CHANGE_LOG_SQL),
    (history.case_timeline, history.CASE_TIMELINE_SQL),
    (history.process_flow_graph, history.PROCESS_FLOW_GRAPH_SQL),
    (history.completion_context, history.COMPLETION_CONTEXT_SQL),
    (cases.archive_ended_cases, cases.ARCHIVE_ENDED_CASES_SQL),
    (cases.audit_reconciliation, cases.AUDIT_RECONCILIATION_SQL),
    (exports.import_database_export, exports.IMPORT_DATABASE_EXPORT_SQL),
    (outputs.raw_list_rows, outputs.RAW_LIST_ROWS_SQL),
    (outputs.inbox_export_sorted, outputs.INBOX_EXPORT_SORTED_SQL),
    (outputs.task_event_records, outputs.TASK_EVENT_RECORDS_SQL),
    (outputs.load_audit_snapshot, outputs.LOAD_AUDIT_SNAPSHOT_SQL),
    (streams.stream_latest_task_variable, variables.LATEST_TASK_VARIABLE_SQL),
    (streams.stream_latest_process_variable, variables.LATEST_PROCESS_VARIABLE_SQL),
    (streams.stream_task_event_feed, events.TASK_EVENT_FEED_SQL),
    (streams.stream_user_event_counts, streams.STREAM_USER_EVENT_COUNTS_SQL),
    (streams.stream_inbox_upsert, inbox.TASK_INBOX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir, sql))
