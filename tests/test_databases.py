"""Tests for database source configuration: named source lookup and secret handling."""

import json
from dataclasses import replace

import pytest
from cohortmill.plans.adoption_snapshot import compute_adoption_measures
from cohortmill.sources.settings import load_sources
from cohortmill.sources.tables import NamedSources, UnknownSourceError, read_table


def test_unknown_source_name_is_rejected(spark, handmade):
    with pytest.raises(UnknownSourceError, match="sales"):
        read_table(spark, NamedSources({"core": handmade}), "monthly_sales")


def test_secrets_are_read_from_environment_and_redacted(tmp_path, monkeypatch):
    # The URL and password are dummy test values.
    monkeypatch.setenv("CORE_PASSWORD", 'made-"up"')
    core_config = {
        "url": "jdbc:postgresql://db.invalid/core",
        "options": {"password": "${CORE_PASSWORD}"},
    }
    (tmp_path / "sources.json").write_text(
        json.dumps({"core": core_config, "lake": "/extracts"})
    )

    sources = load_sources(tmp_path / "sources.json")

    assert sources.named("core").options == {"password": 'made-"up"'}
    assert sources.named("lake").location("events") == "/extracts/events.parquet"
    assert (
        sources.named("core").without_secrets('db.invalid hates made-"up"')
        == "*** hates ***"
    )
    assert "made-" not in repr(sources) and "db.invalid" not in repr(sources)
