"""Commands for parties, their contacts and the phone mart."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from chronomart.cli.commands import CommandRegistry, CommandContext
from chronomart.operators.classifier import ClassifierMetrics
from chronomart.plans import releases
from chronomart.plans.customers import (
    cleansing,
    links,
    model,
    parties,
    phones,
    profiling,
)
from chronomart.plans.customers.mart import PhoneMart
from chronomart.sources.tables import CONTACTS, LINKS, PARTIES, PARTY_TYPES

command = CommandRegistry()

_MART = (
    "--warehouse",
    "--data",
    "--load-date",
    "--literal-codes",
    "--case-sensitive-patterns",
)


@command("individuals", "--warehouse", "--data", "--load-date")
def build_individuals(run: CommandContext) -> None:
    """Rebuild the table of master parties that are individuals as of the load date."""
    parties.rebuild_individuals(
        run.warehouse, *run.inputs(PARTIES, PARTY_TYPES), run.load_date
    )


@command("clean-contacts", "--warehouse", "--data")
def clean_contacts(run: CommandContext) -> cleansing.CleansingResult:
    """Normalize, deduplicate and store valid contacts, and quarantine invalid ones."""
    return cleansing.clean_contacts(run.warehouse, *run.inputs(CONTACTS, PARTIES))


@command("phone-mart", *_MART, "--cleaned")
def build_phone_mart(run: CommandContext) -> None:
    """Rebuild the phone mart."""
    _build_phone_mart(run).rebuild(run.warehouse, _read_contacts(run))


@command("release", *_MART, "--cleaned", "--log")
def release(run: CommandContext) -> str:
    """Refresh the order history, date dimension and phone mart, and publish them for downstream consumers."""
    manifest = releases.publish_release(
        run.warehouse, run.changes, _build_phone_mart(run), _read_contacts(run)
    )
    totals = (
        f"{name}: {table['totals']}" for name, table in manifest["tables"].items()
    )
    return "\n".join([f"Release {manifest['release_no']}", *totals])


@command("refresh-phone-mart", *_MART, "--contacts", "--output")
def refresh_phone_mart(run: CommandContext) -> DataFrame:
    """Merge new contacts into the phone mart and list the changed rows. Each input path is processed only once."""
    return _build_phone_mart(run).refresh(
        run.warehouse,
        run.read(run.contacts, CONTACTS),
        delivery=run.contacts.rstrip("/"),
    )


@command("phone-profile", "--warehouse", "--data", "--load-date")
def build_phone_profile(run: CommandContext) -> None:
    """Rebuild the table of top-ranked phone numbers per customer and phone type as of the load date."""
    profiles_df = phones.build_phone_profiles(
        *run.inputs(CONTACTS, LINKS), run.load_date or date.today()
    )
    run.warehouse.publish(phones.PROFILE_TABLE, profiles_df)


@command("score-contacts", "--warehouse", "--contacts", "--retrain")
def score_contacts(run: CommandContext) -> ClassifierMetrics:
    """Store each contact's predicted probability of being good, and report holdout metrics."""
    return profiling.score_contacts(
        run.warehouse, run.read(run.contacts, CONTACTS), run.retrain
    )


@command("suggest-links", "--warehouse", "--data", "--retrain", "--output")
def suggest_links(run: CommandContext) -> DataFrame:
    """Store and list the most likely master record for each unlinked party."""
    links.suggest_links(
        run.warehouse, *run.inputs(CONTACTS, PARTIES, LINKS), run.retrain
    )
    return run.warehouse.read(links.REVIEW_QUEUE)


def _build_phone_mart(run: CommandContext) -> PhoneMart:
    base_ranking = model.LITERAL if run.literal_codes else model.INTENDED_RANKING
    ranking = replace(base_ranking, case_sensitive_patterns=run.case_sensitive_patterns)
    return PhoneMart.from_folder(run.spark, run.data, run.load_date, ranking)


def _read_contacts(run: CommandContext) -> DataFrame:
    return (
        run.warehouse.read(cleansing.CLEAN_CONTACTS)
        if run.cleaned
        else run.inputs(CONTACTS)[0]
    )
