"""Test that each job expressible in SQL returns exactly the same rows as its reference query."""

import pytest

from skillmill.plans.captures import (
    audits,
    changes,
    collector,
    loads,
    searches,
    vacancies,
)
from skillmill.plans.dictionary import tree
from skillmill.plans.employers import evidence, matching, namesakes, profiles
from skillmill.plans.ranking import tables as ranking_tables
from skillmill.plans.ranking import upkeep
from skillmill.plans.registry import quality, records
from skillmill.plans.skills import network, rankings, reliability, trends, wording
from skillmill.streaming import fetching, links, skills
from skillmill.streaming.vacancies import stream_vacancy_lifetimes
from tests.support.tables import assert_rows_equal

JOBS = [
    tree.activity_code_ancestors,
    tree.activity_tree_rollup,
    tree.resolve_activity_codes,
    records.flatten_registry,
    records.filter_registry_by_prefixes,
    records.secondary_telecom_companies,
    quality.validate_registry_records,
    searches.api_search_links,
    vacancies.vacancies_from_api,
    collector.collect_vacancies_api,
    loads.load_first_page_vacancies,
    loads.strict_api_batches,
    audits.fetch_backlog,
    audits.search_paging_gaps,
    audits.search_yield,
    changes.vacancy_skill_changes,
    changes.upsert_vacancies,
    matching.clean_employer_names,
    matching.flag_telecom_vacancies,
    matching.find_telecom_vacancies,
    matching.unmatched_employers,
    evidence.match_by_employer_id,
    namesakes.ambiguous_registry_names,
    namesakes.company_name_groups,
    profiles.telecom_employer_profiles,
    profiles.employer_daily_skill_text,
    rankings.rank_stored_skills,
    rankings.top_ten_telecom_skills,
    rankings.top_skills_by_activity_class,
    rankings.top_skills_by_telecom_subcode,
    rankings.top_skills_by_seniority,
    reliability.telecom_skill_concentration,
    reliability.telecom_ranking_stability,
    trends.telecom_skill_lift,
    trends.skill_monthly_trend,
    wording.unlisted_skill_mentions,
    network.skill_pairs,
    network.frequent_skill_sets,
    ranking_tables.reset_and_reload_tables,
    upkeep.dedupe_stored_vacancies,
    upkeep.incremental_skill_counts,
    skills.stream_telecom_skill_ranking,
    skills.stream_skill_demand_windows,
    fetching.stream_fetch_health,
    fetching.stream_block_episodes,
    links.stream_link_fetches,
    stream_vacancy_lifetimes,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, tables, job):
    assert_rows_equal(job(spark, tables.dir), tables.stated(job.__name__))
