"""Registry of the queries and streaming jobs available to the CLI, keyed by name."""

from callsift.plans.answers import captures, invocations, requests, steps, upkeep
from callsift.plans.audits import origins, subjects, tokens
from callsift.plans.logs import crashes, hygiene, lines, service
from callsift.plans.models import (
    abuse,
    forecast,
    route_suggestions,
    segments,
    templates,
)
from callsift.plans.traffic import callers, hourly, routing, volume
from callsift.plans.triggers import calls, cascades, objects
from callsift.streaming import (
    alerts,
    answers,
    compaction,
    counts,
    preflights,
    sessions,
    upserts,
)

QUERIES = {
    query.__name__: query
    for query in (
        requests.process_requests,
        requests.process_requests_by_config,
        requests.process_requests_with_handler,
        requests.write_responses,
        requests.apply_handler,
        requests.apply_handler_with_context,
        steps.read_requests,
        steps.normalize_headers,
        steps.validate_bearer,
        steps.extract_claims,
        steps.classify_cors,
        steps.classify_cors_by_policy,
        steps.match_routes,
        steps.match_route_table,
        steps.access_log,
        invocations.process_invocations,
        invocations.process_invocations_with_handler,
        invocations.decode_bodies,
        invocations.build_responses,
        invocations.function_log,
        captures.ingest_capture_files,
        captures.capture_files_to_responses,
        captures.upsert_responses,
        upkeep.expire_stored_responses,
        upkeep.erase_subjects,
        tokens.auth_failure_report,
        tokens.expired_token_use,
        tokens.unsigned_token_use,
        tokens.tampered_tokens,
        tokens.shared_tokens,
        tokens.claim_profile,
        subjects.subject_activity,
        subjects.identity_clusters,
        subjects.approx_active_subjects,
        origins.cors_denial_report,
        volume.traffic_rollup,
        volume.recording_quality,
        volume.replay_sample,
        volume.approx_frequent_targets,
        routing.config_change_impact,
        routing.route_coverage,
        routing.top_not_found_paths,
        callers.peer_sessions,
        callers.peak_request_rate,
        callers.health_probe_gaps,
        hourly.traffic_anomalies,
        calls.trigger_activity,
        calls.payload_schema_profile,
        calls.retried_invocations,
        calls.unfinished_changes,
        objects.merge_object_changes,
        objects.object_state_history,
        objects.many_to_many_links,
        cascades.invocation_cascades,
        cascades.function_reach,
        lines.parse_access_lines,
        lines.split_instance_logs,
        lines.redact_log_secrets,
        lines.search_logs,
        hygiene.log_completeness,
        hygiene.secret_leak_report,
        hygiene.cache_settings_in_use,
        crashes.assemble_crash_reports,
        crashes.crash_groups,
        service.daily_service_levels,
        service.deployment_comparison,
        service.peak_concurrency,
        service.cold_starts,
        service.approx_latency_quantiles,
        abuse.abusive_peer_scores,
        abuse.score_later_traffic,
        segments.peer_segments,
        forecast.traffic_forecast,
        templates.error_message_templates,
        route_suggestions.route_rule_suggestions,
        answers.stream_requests,
        answers.stream_route_handlers,
        answers.stream_invocations,
        counts.stream_outcome_windows,
        counts.stream_log_error_counts,
        alerts.stream_auth_failure_alerts,
        sessions.stream_subject_sessions,
        preflights.stream_preflight_followups,
        upserts.stream_object_upserts,
        compaction.compact_stream_outputs,
    )
}

STREAMS = {
    "requests": answers.start_requests,
    "invocations": answers.start_invocations,
    "outcome_windows": counts.start_outcome_windows,
    "log_error_counts": counts.start_log_error_counts,
    "auth_failure_alerts": alerts.start_auth_failure_alerts,
    "subject_sessions": sessions.start_subject_sessions,
    "preflight_followups": preflights.start_preflight_followups,
    "object_upserts": upserts.start_object_upserts,
}
