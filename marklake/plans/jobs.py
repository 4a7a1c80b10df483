"""Runnable jobs over a register folder.

Every job has the signature ``job(spark, root) -> DataFrame``: ``root`` is the folder
holding the register's Parquet tables (``<root>/<table>.parquet``). Jobs only compose
operators; they add no logic of their own beyond fixing report parameters.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marklake.functions.sql import register_sql_functions
from marklake.operators import (
    analytics,
    audits,
    dossiers,
    graphs,
    joined_marts,
    layout,
    marts,
    models,
    releases,
    reports,
    rule_table,
    staging,
    text_mining,
)
from marklake.operators import state as state_ops
from marklake.plans import pipeline
from marklake.schemas import (
    APPLICATION_MAIN,
    CIPO_CLASSIFICATION,
    DATASETS,
    INTERESTED_PARTY,
    OPPOSITION_CASE,
    WIPO_PENDING_CODES,
    Dataset,
)
from marklake.sources import archives as archive_ops
from marklake.sources import delimited
from marklake.sources.files import write_parquet
from marklake.sources.tables import Register, table_path
from marklake.sources.versions import VersionedTable
from marklake.streaming.filings import run_filing_counts
from marklake.streaming.ingest import run_ingest_stream
from marklake.workspace import run_folder, stored

DEFAULT_TOP_N = 10


def _apps(reg: Register) -> DataFrame:
    return staging.application_rows(reg.application_main)


def _stg_apps(reg: Register) -> DataFrame:
    return staging.stg_applications(reg.application_main, reg.wipo_status_codes, reg.cipo_status_codes)


def _classes(reg: Register) -> DataFrame:
    return staging.stg_classifications(reg.cipo_classification, reg.nice_classification_codes)


def _known_parties(reg: Register) -> DataFrame:
    return staging.known_role_parties(reg.interested_party, reg.party_type_codes)


# --- base and staging models -------------------------------------------------------------


def base_applications(spark: SparkSession, root: str) -> DataFrame:
    return staging.base_applications(Register(spark, root).application_main)


def base_parties(spark: SparkSession, root: str) -> DataFrame:
    return staging.base_parties(Register(spark, root).interested_party)


def base_classifications(spark: SparkSession, root: str) -> DataFrame:
    return staging.base_classifications(Register(spark, root).cipo_classification)


def stg_applications(spark: SparkSession, root: str) -> DataFrame:
    return _stg_apps(Register(spark, root))


def stg_parties(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return staging.stg_parties(reg.interested_party, reg.party_type_codes)


def stg_classifications(spark: SparkSession, root: str) -> DataFrame:
    return _classes(Register(spark, root))


def stg_oppositions(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_oppositions(Register(spark, root).opposition_case)


def active_applications(spark: SparkSession, root: str) -> DataFrame:
    return staging.active_applications(_stg_apps(Register(spark, root)))


def published_registrations(spark: SparkSession, root: str) -> DataFrame:
    return staging.published_registrations(_stg_apps(Register(spark, root)))


def registrants(spark: SparkSession, root: str) -> DataFrame:
    return staging.registrants(stg_parties(spark, root))


def application_classes(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return staging.application_classes(_stg_apps(reg), _classes(reg))


def application_parties(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return staging.application_parties(staging.active_applications(_stg_apps(reg)), stg_parties(spark, root))


# --- marts -------------------------------------------------------------------------------


def filings(spark: SparkSession, root: str) -> DataFrame:
    return marts.filings(_apps(Register(spark, root)))


def registrations(spark: SparkSession, root: str) -> DataFrame:
    return marts.registrations(_apps(Register(spark, root)))


def filings_categories(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return marts.filings_categories(_apps(reg), _classes(reg))


def registrations_categories(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return marts.registrations_categories(_apps(reg), _classes(reg))


def trademark_owners(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return marts.trademark_owners(_apps(reg), _known_parties(reg))


def plaintiffs(spark: SparkSession, root: str) -> DataFrame:
    return marts.plaintiffs(Register(spark, root).opposition_case)


# --- reports -----------------------------------------------------------------------------


def filings_newest_first(spark: SparkSession, root: str) -> DataFrame:
    return reports.newest_first(filings(spark, root))


def top_owners(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_names(trademark_owners(spark, root), "party_name", DEFAULT_TOP_N)


def top_plaintiffs(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_names(plaintiffs(spark, root), "plaintiff_name", DEFAULT_TOP_N)


def rank_owners(spark: SparkSession, root: str) -> DataFrame:
    return reports.rank_small(top_owners(spark, root), "count")


def registered_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.registered_by_category(registrations_categories(spark, root), "decade")


def applications_and_registrations(spark: SparkSession, root: str) -> DataFrame:
    return reports.applications_and_registrations(filings(spark, root), registrations(spark, root), "decade")


def registered_vs_disputed(spark: SparkSession, root: str) -> DataFrame:
    return reports.registered_vs_disputed(trademark_owners(spark, root), plaintiffs(spark, root))


def registered_vs_disputed_ranked(spark: SparkSession, root: str) -> DataFrame:
    return reports.registered_vs_disputed_ranked(registered_vs_disputed(spark, root))


def drill_periods(spark: SparkSession, root: str) -> DataFrame:
    return reports.drill_periods(filings(spark, root))


def cross_filter(spark: SparkSession, root: str) -> DataFrame:
    """Registrations in classes 9, 35 and 42 between 1990 and 2009, by decade."""
    reg = Register(spark, root)
    return reports.cross_filter(
        registrations_categories(spark, root), reg.nice_classification_codes, 1990, 2009, (9, 35, 42)
    )


def cumulative_registrations(spark: SparkSession, root: str) -> DataFrame:
    return reports.cumulative_by_year(registrations(spark, root))


# --- analytics ---------------------------------------------------------------------------

SNAPSHOT_DATE = "2024-03-06"


def owner_growth_yoy(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return analytics.owner_growth_yoy(_apps(reg), _known_parties(reg))


def top_owners_by_decade(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return analytics.top_owners_by_decade(_apps(reg), _known_parties(reg), 5)


def owner_first_last_year(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return analytics.owner_first_last_year(_apps(reg), _known_parties(reg))


def approx_distinct_owners_by_year(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return analytics.approx_distinct_owners_by_year(_apps(reg), _known_parties(reg))


def owner_portfolio_by_class(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return analytics.owner_portfolio_by_class(_apps(reg), _known_parties(reg), _classes(reg))


def owner_country_mix(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return analytics.owner_country_mix(_apps(reg), _known_parties(reg))


def owner_province_mix(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return analytics.owner_province_mix(_apps(reg), _known_parties(reg))


def class_share_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return analytics.class_share_by_decade(registrations_categories(spark, root))


def registration_lag_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return analytics.registration_lag_by_decade(Register(spark, root).application_main)


def registration_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.registration_lag_quantiles(Register(spark, root).application_main)


def class_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return analytics.class_cooccurrence(Register(spark, root).cipo_classification)


def declared_class_count_mismatch(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return analytics.declared_class_count_mismatch(reg.application_main, reg.cipo_classification)


def agent_workload(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return analytics.agent_workload(reg.interested_party, reg.application_main)


def top_agents(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_agents(Register(spark, root).interested_party, 20)


def approx_top_agents(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_top_agents(Register(spark, root).interested_party)


def pending_backlog(spark: SparkSession, root: str) -> DataFrame:
    return analytics.pending_backlog(_stg_apps(Register(spark, root)), WIPO_PENDING_CODES)


def status_mix_by_year(spark: SparkSession, root: str) -> DataFrame:
    return analytics.status_mix_by_year(_stg_apps(Register(spark, root)))


def expiring_registrations(spark: SparkSession, root: str) -> DataFrame:
    return analytics.expiring_registrations(Register(spark, root).application_main, SNAPSHOT_DATE)


def opposition_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.opposition_outcomes(Register(spark, root).opposition_case)


def oppositions_by_country_pair(spark: SparkSession, root: str) -> DataFrame:
    return analytics.oppositions_by_country_pair(Register(spark, root).opposition_case)


def plaintiff_defendant_pairs(spark: SparkSession, root: str) -> DataFrame:
    return analytics.plaintiff_defendant_pairs(Register(spark, root).opposition_case)


def opposition_rate_by_class(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return analytics.opposition_rate_by_class(_classes(reg), reg.opposition_case)


def time_to_opposition(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return analytics.time_to_opposition(reg.application_main, reg.opposition_case)


def canonical_party_names(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return analytics.canonical_party_names(reg.interested_party, reg.opposition_case)


def name_rule_hits(spark: SparkSession, root: str) -> DataFrame:
    return analytics.name_rule_hits(Register(spark, root).interested_party)


# --- audits ------------------------------------------------------------------------------


def key_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.key_audit(Register(spark, root).sources())


def orphan_audit(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    children = {name: df for name, df in reg.sources().items() if name != "application_main"}
    return audits.orphan_audit(reg.application_main, children)


def code_coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    checks = [
        ("application_main.wipo_status_code", reg.application_main, "wipo_status_code", reg.wipo_status_codes),
        ("application_main.cipo_status_code", reg.application_main, "cipo_status_code", reg.cipo_status_codes),
        ("interested_party.party_type_code", reg.interested_party, "party_type_code", reg.party_type_codes),
        (
            "cipo_classification.nice_classification_code",
            reg.cipo_classification,
            "nice_classification_code",
            reg.nice_classification_codes,
        ),
    ]
    return audits.code_coverage_audit(checks)


def date_sanity_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.date_sanity_audit(Register(spark, root).application_main, SNAPSHOT_DATE)


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return audits.column_null_profile(Register(spark, root).sources())


def conflicting_application_records(spark: SparkSession, root: str) -> DataFrame:
    return audits.conflicting_application_records(Register(spark, root).application_main)


# --- text, graphs and state --------------------------------------------------------------


def mark_text_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return text_mining.mark_text_conflicts(Register(spark, root).application_main)


def mark_word_frequency(spark: SparkSession, root: str) -> DataFrame:
    return text_mining.mark_word_frequency(Register(spark, root).application_main, 20)


def similar_mark_pairs(spark: SparkSession, root: str) -> DataFrame:
    return text_mining.similar_mark_pairs(Register(spark, root).application_main)


def agent_components(spark: SparkSession, root: str) -> DataFrame:
    return graphs.agent_components(Register(spark, root).interested_party)


def party_entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    return graphs.party_entity_resolution(Register(spark, root).interested_party)


def opposition_influence_rank(spark: SparkSession, root: str) -> DataFrame:
    return graphs.opposition_influence_rank(Register(spark, root).opposition_case)


LATEST_STATE_COLUMNS = (
    "application_number",
    "current_status_date",
    "cipo_status_code",
    "filing_date",
    "registration_date",
    "wipo_status_code",
    "registration_number",
    "mark_verbal_element_text",
)


def latest_application_state(spark: SparkSession, root: str) -> DataFrame:
    """Merges all application records into a keyed state table and reads it back."""
    state = VersionedTable(spark, run_folder(spark, "latest_application_state"))
    state_ops.merge_into_state(state, Register(spark, root).application_main)
    return state.read().select(*LATEST_STATE_COLUMNS)


def merge_next_release(spark: SparkSession, root: str) -> DataFrame:
    """Merges the next release's records into the stored state of the current one."""
    state = VersionedTable(spark, run_folder(spark, "merge_next_release"))
    state_ops.merge_into_state(state, Register(spark, root).application_main)
    merged = state_ops.merge_into_state(state, Register(spark, root).table("next_application_main"))
    return merged.select("application_number", "action", *LATEST_STATE_COLUMNS[1:])


def sql_functions(spark: SparkSession, root: str) -> DataFrame:
    """Canonical names of every distinct party name, computed by SQL calling the functions."""
    register_sql_functions(spark)
    view = f"interested_party_{uuid.uuid4().hex}"
    Register(spark, root).interested_party.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT party_name, canonical_name(party_name) AS canonical_name "
        f"FROM (SELECT DISTINCT party_name FROM {view})"
    )


# --- ingest, layout, catalog and pipeline ------------------------------------------------
# These jobs write: every run writes into a fresh folder under the session's checkpoint
# folder (see marklake.workspace) and returns what it wrote, read back.

# Application columns shown when a job returns the whole application table.
APPLICATION_DISPLAY_COLUMNS = tuple(
    c
    for c in APPLICATION_MAIN.schema.names
    if c
    not in (
        "receiving_office_country_code",
        "receiving_office_date",
        "assigning_office_country_code",
        "association_category_id",
        "ip_office_code",
        "divisional_application_country_code",
        "divisional_application_date",
        "classification_term_office_country_code",
        "classification_term_source_category",
        "geographical_indication_kind_category_code",
        "geographical_indication_translation_sequence_number",
        "geographical_indication_translation_text",
        "doubtful_case_registration_number",
    )
)


def _extract_into(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Extracts the landed archives into ``folder/raw`` and stores the outcomes once."""
    archive_ops.extract_archives(Register(spark, root).landed_archives, f"{folder}/raw").write.parquet(
        f"{folder}/status"
    )
    return spark.read.parquet(f"{folder}/status")


def extract_archives(spark: SparkSession, root: str) -> DataFrame:
    """Extracts every landed archive into a raw zone; returns the stored outcome table."""
    return _extract_into(spark, root, run_folder(spark, "extract_archives"))


def archive_failures(spark: SparkSession, root: str) -> DataFrame:
    """Extracts the archives, writes the failure file beside the raw zone and returns it."""
    folder = run_folder(spark, "archive_failures")
    status = _extract_into(spark, root, folder)
    path = f"{folder}/archive_failures"
    archive_ops.write_failures(archive_ops.archive_failures(status), path)
    return (
        spark.read.schema("archive string, error string")
        .option("header", True)
        .option("multiLine", True)
        .csv(path)
    )


def _ingest_one(spark: SparkSession, root: str, dataset: Dataset) -> DataFrame:
    path = run_folder(spark, f"ingest_{dataset.name}") + f"/{dataset.name}"
    write_parquet(delimited.parse_dataset(Register(spark, root).delimited_lines, dataset), path)
    return spark.read.parquet(path)


def ingest_application_main(spark: SparkSession, root: str) -> DataFrame:
    return _ingest_one(spark, root, APPLICATION_MAIN).select(*APPLICATION_DISPLAY_COLUMNS)


def ingest_interested_party(spark: SparkSession, root: str) -> DataFrame:
    return _ingest_one(spark, root, INTERESTED_PARTY)


def ingest_cipo_classification(spark: SparkSession, root: str) -> DataFrame:
    return _ingest_one(spark, root, CIPO_CLASSIFICATION)


def ingest_opposition_case(spark: SparkSession, root: str) -> DataFrame:
    return _ingest_one(spark, root, OPPOSITION_CASE)


def ingest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines that do not parse cleanly, stored as a quarantine table and read back."""
    path = run_folder(spark, "ingest_quarantine") + "/quarantine"
    delimited.quarantine(Register(spark, root).delimited_lines).write.parquet(path)
    return spark.read.parquet(path)


def ingest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.ingest_lines(
        spark, Register(spark, root).delimited_lines, run_folder(spark, "ingest_snapshot") + "/typed"
    )


def stream_ingest_delimited(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "stream_ingest_delimited")
    return run_ingest_stream(
        spark, table_path(root, "delimited_lines") + "*", f"{folder}/checkpoint", f"{folder}/tables", base_path=root
    )


def stream_filings_counts(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "stream_filings_counts")
    return run_filing_counts(
        spark, table_path(root, "application_main") + "*", f"{folder}/checkpoint", f"{folder}/result", base_path=root
    )


def register_external_tables(spark: SparkSession, root: str) -> DataFrame:
    paths = {d.name: table_path(root, d.name) for d in DATASETS}
    return pipeline.register_external_tables(spark, paths)


def _laid_out(spark: SparkSession, root: str, dataset: Dataset) -> DataFrame:
    writer, extra = pipeline.LAYOUTS[dataset.name]
    path = run_folder(spark, f"layout_{dataset.name}") + f"/{dataset.name}"
    writer(Register(spark, root).table(dataset.name), path)
    return layout.read_laid_out(spark, path, dataset.schema, extra)


def write_applications_by_registration_year(spark: SparkSession, root: str) -> DataFrame:
    return _laid_out(spark, root, APPLICATION_MAIN).select(*APPLICATION_DISPLAY_COLUMNS, "registration_year")


def write_parties_by_role_range(spark: SparkSession, root: str) -> DataFrame:
    return _laid_out(spark, root, INTERESTED_PARTY)


def write_classifications_by_class_range(spark: SparkSession, root: str) -> DataFrame:
    return _laid_out(spark, root, CIPO_CLASSIFICATION)


def write_oppositions_clustered(spark: SparkSession, root: str) -> DataFrame:
    return _laid_out(spark, root, OPPOSITION_CASE)


def publish_views(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return pipeline.publish_views(spark, reg.sources(), reg.code_tables())


def materialize_marts(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return pipeline.materialize_marts(
        spark, reg.sources(), reg.code_tables(), run_folder(spark, "materialize_marts") + "/marts"
    )


def refresh_snapshot(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return pipeline.refresh_snapshot(
        spark, reg.landed_archives, reg.code_tables(), run_folder(spark, "refresh_snapshot")
    )


def _landed_releases(reg: Register) -> dict[str, DataFrame]:
    return {"2024-03-06": reg.landed_archives, "2024-06-05": reg.table("next_landed_archives")}


def roll_to_next_release(spark: SparkSession, root: str) -> DataFrame:
    """Takes the release of March 2024 and then that of June 2024 into the same tables."""
    reg = Register(spark, root)
    folder = run_folder(spark, "roll_to_next_release")
    return pipeline.roll_to_next_release(spark, _landed_releases(reg), reg.code_tables(), folder)


def publish_release_switch(spark: SparkSession, root: str) -> DataFrame:
    """What readers find while the release of June 2024 is prepared, published and taken back."""
    reg = Register(spark, root)
    folder = run_folder(spark, "publish_release_switch")
    return pipeline.publish_release_switch(spark, _landed_releases(reg), reg.code_tables(), folder)


# --- learned models ----------------------------------------------------------------------


def registration_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return models.registration_outcome_model(reg.application_main, reg.cipo_classification, reg.interested_party)


def class_suggestion_model(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return models.class_suggestion_model(reg.application_main, reg.cipo_classification)


def renewals_due_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.renewals_due_by_month(Register(spark, root).application_main, SNAPSHOT_DATE)


def filing_language_mix(spark: SparkSession, root: str) -> DataFrame:
    return analytics.filing_language_mix(Register(spark, root).application_main)


# --- releases ----------------------------------------------------------------------------


def _two_releases(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    reg = Register(spark, root)
    return reg.application_main, reg.table("next_application_main")


def application_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Every application's successive statuses over both releases."""
    return releases.application_status_history(*_two_releases(spark, root))


def release_changes(spark: SparkSession, root: str) -> DataFrame:
    """What changed in each application from one release to the next, column by column."""
    return releases.release_changes(*_two_releases(spark, root))


def update_period_marts(spark: SparkSession, root: str) -> DataFrame:
    """Stores both yearly marts of one release and brings them up to the next."""
    folder, out = run_folder(spark, "update_period_marts"), None
    for name, build in (("filings", marts.filings), ("registrations", marts.registrations)):
        mart = releases.YearlyMart(spark, f"{folder}/{name}")
        for release in _two_releases(spark, root):
            changes = mart.update(build(staging.application_rows(release)))
        part = changes.select(F.lit(name).alias("mart"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def watch_new_filings(spark: SparkSession, root: str) -> DataFrame:
    """Newly filed applications whose mark text resembles that of an active registration."""
    return text_mining.watch_new_filings(*_two_releases(spark, root))


def publish_named_tables(spark: SparkSession, root: str) -> DataFrame:
    """The four laid-out tables under their own names in the catalog, counted by partition."""
    return pipeline.publish_named_tables(spark, Register(spark, root).sources(), run_folder(spark, "publish_named_tables"))


def cross_filter_report(spark: SparkSession, root: str) -> DataFrame:
    """All six marts under one selection of decades, classes and names."""
    reg = Register(spark, root)
    return reports.cross_filter_marts(
        pipeline.build_marts(reg.sources(), reg.code_tables()),
        reg.nice_classification_codes,
        decades=(1990, 2000),
        class_codes=(9, 35, 42),
        names=("Molson Canada", "Canadian Tire Corporation", "Unilever PLC"),
    )


def plaintiffs_by_name_column(spark: SparkSession, root: str) -> DataFrame:
    """The plaintiff ranking under each of the three name columns."""
    return marts.plaintiffs_by_name_column(Register(spark, root).opposition_case)


def outcome_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Registration outcomes from 2020 on, predicted from earlier decisions."""
    rows = Register(spark, root).table("examined_applications")
    return models.outcome_backtest(rows, "2020-01-01", run_folder(spark, "outcome_backtest"))


def class_suggestion_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Nice classes of filings from 2018 on, suggested from earlier ones."""
    rows = Register(spark, root).table("examined_applications")
    return models.class_suggestion_backtest(rows, "2018-01-01", run_folder(spark, "class_suggestion_backtest"))


def update_joined_marts(spark: SparkSession, root: str) -> DataFrame:
    """Stores the marts that need a join, or count names, and brings them up to the next release.

    That release lists all applications anew, and brings the rows of the raw extracts.
    """
    reg, folder = Register(spark, root), run_folder(spark, "update_joined_marts")
    added = {ds.name: delimited.parse_dataset(reg.delimited_lines, ds) for ds in DATASETS}
    applications = reg.table("next_application_main").unionByName(added["application_main"])
    changes = joined_marts.mart_changes(reg.sources(), applications, added, reg.code_tables())
    built = pipeline.build_marts(reg.sources(), reg.code_tables())
    out = None
    for mart, changed in changes.items():
        counts = joined_marts.CountTable(spark, f"{folder}/{mart}")
        counts.apply("first release", reports.long_marts({mart: built[mart]}))
        before = counts.read()
        counts.apply("next release", changed)
        part = joined_marts.compare_counts(before, counts.read()).select(F.lit(mart).alias("mart"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def replace_changed_years(spark: SparkSession, root: str) -> DataFrame:
    """Stores the applications by registration year and replaces the years that the next release changes."""
    table = layout.YearPartitions(spark, run_folder(spark, "replace_changed_years"), APPLICATION_MAIN.schema)
    for release in _two_releases(spark, root):
        changes = table.update(release)
    return changes


LINKED_CHOICES = {"owner": "Molson Canada", "class_codes": (9, 35), "years": (1990, 2009)}


def linked_cross_filter(spark: SparkSession, root: str) -> DataFrame:
    """All six marts as a chosen owner, two classes, two decades, and all of these leave them."""
    reg, out = Register(spark, root), None
    for choice, chosen in {"owner": ["owner"], "class": ["class_codes"], "decade": ["years"], "all": LINKED_CHOICES}.items():
        narrowed = reports.linked_sources(reg.sources(), **{name: LINKED_CHOICES[name] for name in chosen})
        rows = reports.long_marts(pipeline.build_marts(narrowed, reg.code_tables()))
        part = stored(rows.select(F.lit(choice).alias("choice"), "*"), "linked_cross_filter")
        out = part if out is None else out.unionByName(part)
    return out


def canonical_names_by_rule_table(spark: SparkSession, root: str) -> DataFrame:
    """Party names matched to thousands of rules, made from the legal names of current owners."""
    parties = Register(spark, root).interested_party
    rules = rule_table.leading_word_rules(parties, "current_owner_legal_name")
    matched = rule_table.match_rules(rule_table.folded_counts(parties, "party_name"), rules)
    return matched.select("name_key", "needle", "company", "n_rows")


def application_families(spark: SparkSession, root: str) -> DataFrame:
    return graphs.application_families(Register(spark, root).application_main)


def ownership_transfers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.ownership_transfers(Register(spark, root).interested_party)


def registration_survival(spark: SparkSession, root: str) -> DataFrame:
    return analytics.registration_survival(Register(spark, root).application_main, SNAPSHOT_DATE)


def application_dossiers(spark: SparkSession, root: str) -> DataFrame:
    """Nested records of all applications, stored and read back."""
    reg = Register(spark, root)
    table = VersionedTable(spark, run_folder(spark, "application_dossiers"))
    return table.replace(dossiers.application_dossiers(reg.sources(), reg.code_tables()))
