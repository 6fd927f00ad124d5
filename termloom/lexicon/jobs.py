"""Entry points for the lexicon jobs. Each job reads its tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.lexicon import (
    names,
    records,
    search,
    search_log,
    statistics,
    translation,
    wordings,
)
from termloom.lexicon.spelling import suggest_corrections, apply_corrections
from termloom.operators.staging import stage
from termloom.plans.edition import edition_for_definitions, read_edition
from termloom.plans.flatten import definitions, terms
from termloom.sources.store import TableStore
from termloom.sources.tables import read_searches


def preferred_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible concept's preferred term in all four dialects."""
    edition = read_edition(spark, data_dir)
    return names.get_preferred_terms(edition.ids, terms(edition), edition.full_names)


def gp_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the Bokmål and Nynorsk display names for general practitioners."""
    edition = read_edition(spark, data_dir)
    return names.select_gp_display_names(edition.ids, terms(edition))


def dialect_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concepts whose preferred term differs between two dialects of a language."""
    edition = read_edition(spark, data_dir)
    return names.find_dialect_differences(edition.ids, terms(edition))


def preferred_term_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concepts without exactly one preferred synonym, or with multiple full names, in a dialect."""
    return names.find_preferred_term_violations(terms(read_edition(spark, data_dir)))


def ambiguous_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that refer to multiple concepts within a dialect."""
    return wordings.find_ambiguous_terms(terms(read_edition(spark, data_dir)))


def definition_term_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link definitions to the other concepts whose terms they mention."""
    edition = read_edition(spark, data_dir)
    definitions_df = definitions(edition_for_definitions(edition.release))
    return wordings.find_definition_term_mentions(terms(edition), definitions_df)


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count terms by dialect, type and acceptability, with subtotals."""
    return statistics.compute_term_statistics(terms(read_edition(spark, data_dir)))


def term_word_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the weighted inverted index used for term search."""
    index = search.build_word_index(terms(read_edition(spark, data_dir)))
    return search.WORD_INDEX.publish(TableStore(spark, output_dir), index)


def search_terms(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top-ranked concepts from the word index for each query in the search log."""
    index = search.build_word_index(terms(read_edition(spark, data_dir)))
    return search_log.rank_search_results(read_searches(spark, data_dir), index, limit)


def search_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections from the index for misspelled and truncated words in the search log."""
    index = search.build_word_index(terms(read_edition(spark, data_dir)))
    return suggest_corrections(read_searches(spark, data_dir), index)


def tolerant_search_terms(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top-ranked concepts for each logged query after correcting its unknown words."""
    searches = read_searches(spark, data_dir)
    index = stage(search.build_word_index(terms(read_edition(spark, data_dir))))
    corrected_searches = stage(
        apply_corrections(searches, suggest_corrections(searches, index))
    )
    return search_log.rank_search_results(corrected_searches, index, limit)


def search_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per dialect, how often searches return no results and how user-selected concepts rank."""
    return search_log.evaluate_search_quality(
        read_searches(spark, data_dir), search_terms(spark, data_dir)
    )


def missing_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queries that lead users to a concept but are missing from its terms."""
    edition = read_edition(spark, data_dir)
    index = search.build_word_index(terms(edition))
    return search_log.find_missing_synonyms(
        read_searches(spark, data_dir), index, edition.eligible
    )


def concept_term_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one JSON record per concept, with its terms, definitions and parents."""
    edition = read_edition(spark, data_dir)
    concept_records = records.build_concept_term_records(
        edition.ids, terms(edition), definitions(edition), edition.links
    )
    return TableStore(spark, output_dir).replace(
        "records", concept_records, file_format="json"
    )


def bilingual_glossary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a glossary of each concept's Norwegian and English synonyms."""
    return translation.build_bilingual_glossary(terms(read_edition(spark, data_dir)))


def translation_coverage_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Norwegian translation and definition coverage by semantic tag."""
    return translation.compute_translation_coverage_by_tag(
        read_edition(spark, data_dir)
    )


def translation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank untranslated concepts by the number of published concepts that reference them."""
    return translation.rank_translation_backlog(read_edition(spark, data_dir))
