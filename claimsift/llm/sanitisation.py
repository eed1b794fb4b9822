"""Redaction of personal data (PII) and the terms that could disclose it (Sánchez and Batet, 2016).

Redacting an address is not enough if a name next to it occurs nowhere else. Every identifier is therefore
a protected entity ``c`` with information content ``IC(c) = -log p(c)``, of which a term ``t`` discloses
``PMI(c, t) = log(p(c | t) / p(c))``. Probabilities are relative document frequencies and ignore position within
a document. A term that discloses at least ``IC(c) / strictness`` is replaced in every document that mentions
the entity by its most specific generalisation below that threshold, or redacted if there is none.

Only built-in Spark functions are used. By default, documents without an identifier are unchanged. Null
text has no spans and stays null. Duplicate rows count as separate documents and get the same result.
Texts are never truncated. Empty input produces empty output, and other columns are preserved
unless their names collide with an output column.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.llm.expressions import (
    covered_positions,
    find_all,
    let,
    find_match_spans,
    replace_spans,
    text_or_empty,
)
from claimsift.llm.frames import (
    document_key,
    join_document_results,
    salted_join,
    split_by_bitmap,
    screen_by_id,
    stored_step,
    temp_column_name,
    with_struct_fields,
)
from claimsift.llm.identifiers import (
    IDENTIFIER_TYPES,
    TERM_CHARACTERS,
    IdentifierType,
    find_identifiers,
)
from claimsift.sources.scratch import materialize

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REDACTED]"
PREFIX_LENGTHS = (3, 1)

_TERM_PATTERN = f"[{TERM_CHARACTERS}]+"


@dataclass(frozen=True)
class SanitisationPolicy:
    """Configuration for which identifier types to protect and how strictly.

    A ``strictness`` of 1 replaces only terms that fully disclose an entity. A term must co-occur with an entity
    in at least ``min_support`` documents, because one observation gives no reliable estimate. ``taxonomy`` maps
    lowercase terms to their generalisations, most specific first; all other terms are generalised to a prefix.
    If ``everywhere`` is set, a disclosing term is also replaced in documents that do not mention the entity.
    """

    kinds: Sequence[IdentifierType] = IDENTIFIER_TYPES
    strictness: float = 1.25
    min_support: int = 2
    taxonomy: Mapping[str, Sequence[str]] = field(default_factory=dict)
    everywhere: bool = False

    def __post_init__(self) -> None:
        if not self.kinds or self.strictness < 1:
            raise ValueError(
                "A policy needs a kind of identifier, and a strictness of at least 1"
            )


def with_sensitive_spans(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Add ``spans``: the ``(start, end, kind, replacement)`` of identifiers and disclosing terms, sorted by start."""
    return _with_span_result(docs, policy, lambda spans: spans.alias("spans"))


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Replace every sensitive span in ``text``. Overlapping identifiers each get their own placeholder."""

    def redact_text(spans: Column) -> Column:
        redacted = replace_spans(
            F.split("text", ""), spans, lambda span: span["replacement"]
        )
        return F.when(F.size(spans) == 0, F.col("text")).otherwise(redacted)

    return _with_span_result(
        docs, policy, lambda spans: let(spans, redact_text).alias("text")
    )


def _with_span_result(
    docs: DataFrame,
    policy: SanitisationPolicy,
    build_result: Callable[[Column], Column],
) -> DataFrame:
    """Add the column produced by applying ``build_result`` to each document's sensitive spans."""

    def build_identifier_span(match: Column) -> Column:
        return _span(
            match,
            match["rank"],
            match["kind"],
            F.concat(F.lit("["), F.upper(match["kind"]), F.lit("]")),
        )

    term_spans_col = temp_column_name()
    identifier_spans = F.transform(
        find_identifiers(text_or_empty(), policy.kinds), build_identifier_span
    )
    sorted_spans = F.sort_array(
        F.concat(
            identifier_spans, F.coalesce(F.col(term_spans_col)["spans"], F.array())
        )
    )
    spans = F.transform(sorted_spans, lambda span: span.dropFields("rank"))
    return with_struct_fields(
        join_document_results(docs, _term_spans(docs, policy), term_spans_col),
        F.struct(build_result(spans)),
    ).drop(term_spans_col)


def _span(match: Column, rank: Column, kind: Column, replacement: Column) -> Column:
    fields = {
        "start": match["start"],
        "rank": rank,
        "end": match["end"],
        "kind": kind,
        "replacement": replacement,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


@stored_step
def _term_spans(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return ``(document, spans)`` for occurrences of each document's disclosing terms outside identifiers."""
    replacements = _compute_replacements(docs, policy)
    candidate_docs, _ = screen_by_id(docs, replacements.select("document.doc_id"))
    identifier_positions = covered_positions(
        find_identifiers(F.col("text"), policy.kinds)
    )
    char_spans = F.transform(
        identifier_positions,
        lambda pos: F.struct(pos.alias("start"), (pos + 1).alias("end")),
    )
    masked_text = let(
        char_spans,
        lambda spans: replace_spans(F.split("text", ""), spans, lambda _: F.lit(" ")),
    )
    span = _span(F.col("found"), F.lit(0), F.lit(TERM_KIND), F.col("replacement"))
    return (
        candidate_docs.select(
            document_key().alias("document"), masked_text.alias("visible")
        )
        .select(
            "document",
            F.explode(find_match_spans(F.col("visible"), _TERM_PATTERN)).alias("found"),
        )
        .withColumn("term", F.lower("found.value"))
        .join(replacements, ["document", "term"])
        .groupBy("document")
        .agg(F.collect_set(span).alias("spans"))
    )


def _compute_replacements(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return ``(document, term, replacement)`` for the disclosing terms of each document."""
    num_docs = F.lit(float(max(docs.count(), 1)))
    terms = _extract_terms(docs)
    vocabulary = materialize(
        terms.groupBy("term").agg(F.count("*").alias("with_term")), "vocabulary"
    )
    co_occurrences = _get_term_co_occurrences(docs, vocabulary, num_docs, policy)
    disclosing_terms = (
        co_occurrences.groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.sum("rows").alias("with_both"))
        .filter(_discloses(F.col("with_both"), F.col("with_entity"), num_docs, policy))
        .select(
            "entity",
            "term",
            _disclosure_threshold(F.col("with_entity"), num_docs, policy).alias(
                "allowed"
            ),
        )
    )
    generalisations = _generalise_terms(
        materialize(disclosing_terms, "disclosing"), vocabulary, num_docs, policy
    )
    if policy.everywhere:
        candidate_terms, _ = split_by_bitmap(terms, generalisations, F.col("term"))
        broadest_per_term = materialize(
            generalisations.groupBy("term").agg(F.max("choice").alias("choice")),
            "choices",
        )
        matched_terms = salted_join(
            candidate_terms, broadest_per_term, ["term"], "document"
        )
    else:
        matched_terms = salted_join(
            co_occurrences,
            generalisations,
            ["entity", "term"],
            "document",
            keys_from=co_occurrences,
        )
    replacements = matched_terms.groupBy("document", "term").agg(
        F.max("choice")["general"].alias("replacement")
    )
    return materialize(replacements, "replacements")


def _disclosure_threshold(
    entity_doc_count: Column, num_docs: Column, policy: SanitisationPolicy
) -> Column:
    return F.log(num_docs / entity_doc_count) / policy.strictness


def _discloses(
    joint_doc_count: Column,
    entity_doc_count: Column,
    num_docs: Column,
    policy: SanitisationPolicy,
) -> Column:
    pmi = F.log(joint_doc_count / F.col("with_term") * (num_docs / entity_doc_count))
    return (
        (joint_doc_count >= policy.min_support)
        & (pmi > 0)
        & (pmi >= _disclosure_threshold(entity_doc_count, num_docs, policy))
    )


def _get_term_co_occurrences(
    docs: DataFrame, vocabulary: DataFrame, num_docs: Column, policy: SanitisationPolicy
) -> DataFrame:
    """Join :func:`_find_entity_mentions` to each ``term`` in the same document that could disclose the entity.

    A term is pruned only if it would miss the threshold even at the highest co-occurrence count that the two
    document frequencies allow. A term too frequent to disclose the most frequent entity cannot disclose any entity.
    """

    def could_disclose(entity_doc_count: Column) -> Column:
        return _discloses(
            F.least(entity_doc_count, "with_term"), entity_doc_count, num_docs, policy
        )

    mentions = _find_entity_mentions(docs, num_docs, policy)
    (max_entity_doc_count,) = mentions.agg(F.max("with_entity")).first()
    pruned_vocabulary = materialize(
        vocabulary.filter(could_disclose(F.lit(max_entity_doc_count or 1))), "telling"
    )
    candidate_docs, _ = screen_by_id(docs, mentions.select("document.doc_id"))
    candidate_terms = materialize(
        salted_join(
            _extract_terms(candidate_docs), pruned_vocabulary, ["term"], "document"
        ).distinct(),
        "candidates",
    )
    return salted_join(candidate_terms, mentions, ["document"], "term").filter(
        could_disclose(F.col("with_entity"))
    )


def _find_entity_mentions(
    docs: DataFrame, num_docs: Column, policy: SanitisationPolicy
) -> DataFrame:
    """Return ``(entity, document, rows, with_entity)`` for entities that can be disclosed.

    ``rows`` is the document's row count, including duplicates. Entities that occur in exactly the same documents
    are disclosed by the same terms, so only one representative is kept. The terms of an address directory and
    its duplicates are therefore joined to one address instead of all of them.
    """
    entity = F.explode(
        F.array_distinct(find_identifiers(text_or_empty(), policy.kinds)["entity"])
    )
    mentions = docs.select(document_key().alias("document"), "text").select(
        "document", entity.alias("entity")
    )
    mentions = materialize(
        mentions.groupBy("document", "entity").agg(F.count("*").alias("rows")),
        "mentions",
    )
    fingerprint = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "document")) for seed in range(2))
    )
    entities = (
        mentions.groupBy("entity")
        .agg(F.sum("rows").alias("with_entity"), fingerprint.alias("documents"))
        .filter(
            (F.col("with_entity") >= policy.min_support)
            & (F.col("with_entity") < num_docs)
        )
        .groupBy("documents", "with_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("documents")
    )
    return materialize(
        salted_join(
            mentions, materialize(entities, "entities"), ["entity"], "document"
        ),
        "protected",
    )


def _generalise_terms(
    disclosing_terms: DataFrame,
    vocabulary: DataFrame,
    num_docs: Column,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Return ``(entity, term, choice)`` with the ``level`` and text of the most specific safe generalisation.

    A generalisation's document frequency is at least that of the most frequent term it covers. This gives
    an upper bound on its information content, and therefore on what it can disclose about any entity.
    """
    hierarchy = _broader_terms(F.col("term"), policy.taxonomy)
    hypernyms = sorted(
        {
            hypernym
            for broader_terms in policy.taxonomy.values()
            for hypernym in broader_terms
        }
    )
    term_if_hypernym = F.array_compact(
        F.array(F.when(F.col("term").isin(hypernyms), F.col("term")))
    )
    information_content = (
        vocabulary.select(
            F.explode(F.concat(hierarchy, term_if_hypernym)).alias("general"),
            "with_term",
        )
        .groupBy("general")
        .agg(F.log(num_docs / F.max("with_term")).alias("information"))
    )
    candidates = disclosing_terms.select(
        "*",
        F.posexplode(F.array_append(hierarchy, REDACTION_PLACEHOLDER)).alias(
            "level", "general"
        ),
    )
    generalisations = (
        salted_join(
            candidates,
            materialize(information_content, "generalisations"),
            ["general"],
            "term",
            "left",
            keys_from=candidates,
        )
        .filter(
            (F.col("general") == REDACTION_PLACEHOLDER)
            | F.expr("information < allowed")
        )
        .groupBy("entity", "term")
        .agg(F.min(F.struct("level", "general")).alias("choice"))
    )
    return materialize(generalisations, "choices")


def _broader_terms(term: Column, taxonomy: Mapping[str, Sequence[str]]) -> Column:
    prefix_exprs = [
        F.when(
            F.length(term) > length, F.concat(F.left(term, F.lit(length)), F.lit("*"))
        )
        for length in PREFIX_LENGTHS
    ]
    prefixes = F.array_compact(F.array(*prefix_exprs))
    if not taxonomy:
        return prefixes
    hierarchies = F.array(
        *(
            F.lit(list(broader_terms)).cast("array<string>")
            for broader_terms in taxonomy.values()
        )
    )
    return F.coalesce(
        F.try_element_at(F.map_from_arrays(F.lit(list(taxonomy)), hierarchies), term),
        prefixes,
    )


def _extract_terms(docs: DataFrame) -> DataFrame:
    """Return ``(document, term)`` for the distinct lowercase terms of each row."""
    raw_terms = F.array_distinct(find_all(text_or_empty(), _TERM_PATTERN))
    term = F.explode(
        F.array_distinct(F.transform(raw_terms, lambda raw_term: F.lower(raw_term)))
    )
    return docs.select(document_key().alias("document"), "text").select(
        "document", term.alias("term")
    )
