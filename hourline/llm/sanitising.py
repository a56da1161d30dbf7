"""Information-theoretic sanitisation (Sánchez and Batet 2016).

Redacting an entity is not enough if it can be inferred from context. An entity `e` has information
content `IC = -log p(e)`, of which a term `t` discloses `PMI = log(p(e | t) / p(e))`. Both are
estimated from row counts over the whole corpus. In a text that mentions `e`, each term that reaches
the disclosure threshold is replaced by its first safe generalisation, or redacted if it has none.
Texts that mention no entity are never changed.

A term and an entity co-occur if they appear in the same text, at any distance. Pairs whose marginal
counts rule out a disclosure are pruned, which does not affect the result. Implemented entirely in
Spark SQL. Counts are combined map-side, and texts without a mention are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    get,
    inline,
    least,
    lit,
    log2,
    lower,
    map_from_arrays,
    repeat,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    upper,
    when,
)

from hourline.llm.arrays import let, matches, text_or_empty
from hourline.llm.personal_data import (
    DETECTORS,
    PiiDetector,
    find_mentions,
    find_match_spans,
    replace_spans,
)
from hourline.llm.rows import (
    optimization_barrier,
    document_key,
    deduplicate_by_key,
    enable_skew_split,
)
from hourline.workspace import materialize

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

Generaliser = Callable[[Column], Column]

_TERM_CHAR = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_TERM_CHAR}+"


def prefix_generaliser(length: int) -> Generaliser:
    """Return a generaliser that truncates terms longer than `length`, e.g. `10115` to `101*`."""

    def generalise(term: Column) -> Column:
        return when(F.length(term) > length, concat(term.substr(1, length), lit("*")))

    return generalise


def taxonomy_generaliser(hypernyms: Mapping[str, str]) -> Generaliser:
    """Return a generaliser mapping lower-case terms to hypernyms, e.g. `insulin` to `medicine`."""

    def generalise(term: Column) -> Column:
        lookup = map_from_arrays(lit(list(hypernyms)), lit(list(hypernyms.values())))
        return try_element_at(lookup, term)

    return generalise


@dataclass(frozen=True)
class SanitiserConfig:
    """PII detectors, disclosure thresholds and the generalisation hierarchy.

    A term is risky if it discloses at least the fraction `max_disclosure` of an entity's information
    content and co-occurs with it in at least `min_texts` distinct texts. `ladder` lists generalisers
    from most to least specific; each takes a lower-case term and returns null if it does not apply.
    """

    detectors: Sequence[PiiDetector] = DETECTORS
    max_disclosure: float = 0.8
    min_texts: int = 2
    ladder: Sequence[Generaliser] = (prefix_generaliser(3),)

    def forms(self, text: Column) -> Column:
        """Return the distinct lower-case terms of a text and all their generalisations."""

        def add_generalisations(terms: Column) -> Column:
            generalisations = (
                array_compact(transform(terms, generaliser))
                for generaliser in self.ladder
            )
            return array_distinct(concat(terms, *generalisations))

        return let(
            array_distinct(matches(lower(text), _TERM_PATTERN)), add_generalisations
        )


def sanitise(
    docs_df: DataFrame, config: SanitiserConfig = SanitiserConfig()
) -> DataFrame:
    """Return each row's `doc_id`, sanitised `text`, and the `spans` replaced in the original text.

    Each span has `start`, `end`, `kind` and `replacement`. Spans are ordered by detector and
    position, with risky terms last. Null text is treated as empty. Duplicate rows are preserved and
    included in the frequencies, but count once towards `min_texts`. Ids may be null, and empty input
    gives empty output. Texts are not truncated, and other columns are ignored.
    """
    scanned_df = _scan(docs_df, config)
    no_pii_df = scanned_df.filter(size("mentions") == 0)
    masked_text = replace_spans(
        col("text"), col("mentions"), lambda _, n: repeat(lit(" "), n)
    )
    pii_df = materialize(
        scanned_df.filter(size("mentions") > 0).select(
            document_key("text").alias("document"),
            "mentions",
            masked_text.alias("text"),
        )
    )
    disclosures_df = materialize(
        _find_disclosing_forms(pii_df, no_pii_df, docs_df.count(), config)
    )

    def to_redaction_span(mention: Column) -> Column:
        placeholder = concat(lit("["), upper(mention["kind"]), lit("]"))
        return mention.dropFields("value").withField("replacement", placeholder)

    pii_spans = transform("mentions", to_redaction_span)
    spans_df = pii_df.join(
        _find_risky_spans(pii_df, disclosures_df, config), "document", "left"
    )
    spans_df = spans_df.withColumn(
        "spans", concat(pii_spans, coalesce("risky", array()))
    )
    sanitised_text = replace_spans(
        col("text"), col("spans"), lambda span, _: span["replacement"]
    )
    return spans_df.select(
        "document.doc_id", sanitised_text.alias("text"), "spans"
    ).unionByName(no_pii_df.select("doc_id", "text", pii_spans.alias("spans")))


def _scan(docs_df: DataFrame, config: SanitiserConfig) -> DataFrame:
    mentions = find_mentions(col("text"), config.detectors)
    texts_df = docs_df.select("doc_id", text_or_empty().alias("text"))
    return texts_df.withColumn("mentions", optimization_barrier(mentions))


def _entity_key(mention: Column) -> Column:
    return concat_ws(":", mention["kind"], lower(mention["value"]))


def _explode_entities() -> Column:
    return explode(array_distinct(transform("mentions", _entity_key))).alias("entity")


def _find_disclosing_forms(
    pii_df: DataFrame, no_pii_df: DataFrame, n_rows: int, config: SanitiserConfig
) -> DataFrame:
    """Return the (`entity`, `form`) pairs whose form, a term or a generalisation, is risky."""

    def is_disclosing(n_both: Column) -> Column:
        information_content = log2(n_rows / col("n_entity"))
        pmi = information_content + log2(n_both / col("n_form"))
        return (pmi > 1e-9) & (pmi >= config.max_disclosure * information_content)

    def count_with_min_support(
        df: DataFrame, keys: Sequence[str], count_col: str
    ) -> DataFrame:
        counts_df = df.groupBy(*keys).agg(
            F.sum("copies").alias(count_col), count("*").alias("n_texts")
        )
        return counts_df.filter(col("n_texts") >= config.min_texts).drop("n_texts")

    exploded_form = explode(config.forms(col("text"))).alias("form")
    texts_df = pii_df.select("text").unionByName(no_pii_df.select("text"))
    form_counts_df = (
        texts_df.select(exploded_form).groupBy("form").agg(count("*").alias("n_form"))
    )
    form_counts_df = form_counts_df.filter(col("n_form") >= config.min_texts)

    mentions_df = pii_df.select("document.content", _explode_entities())
    mentions_df = mentions_df.groupBy("content", "entity").agg(
        count("*").alias("copies")
    )
    entities_df = materialize(
        mentions_df.join(
            enable_skew_split(
                count_with_min_support(mentions_df, ["entity"], "n_entity")
            ),
            "entity",
        )
    )
    distinct_texts_df = deduplicate_by_key(
        pii_df.select("document.content", "text"), "content"
    )
    forms_df = (
        distinct_texts_df.join(entities_df, "content", "left_semi")
        .select("content", exploded_form)
        .join(enable_skew_split(form_counts_df), "form")
    )
    # Prune early: the co-occurrence count cannot exceed the smaller of the two marginal counts.
    candidates_df = forms_df.join(entities_df, "content").filter(
        is_disclosing(least("n_entity", "n_form"))
    )
    pair_counts_df = count_with_min_support(
        candidates_df, ["entity", "form", "n_entity", "n_form"], "n_both"
    )
    return pair_counts_df.filter(is_disclosing(col("n_both"))).select("entity", "form")


def _find_risky_spans(
    pii_df: DataFrame, disclosures_df: DataFrame, config: SanitiserConfig
) -> DataFrame:
    """Return all `risky` term spans per `document`, with replacements safe for all its entities."""
    doc_entities_df = pii_df.select("document", _explode_entities()).distinct()
    at_risk_entities_df = enable_skew_split(disclosures_df.select("entity").distinct())
    doc_entities_df = doc_entities_df.join(at_risk_entities_df, "entity", "left_semi")
    at_risk_docs_df = pii_df.join(
        doc_entities_df.select("document").distinct(), "document", "left_semi"
    )

    term = lower("value")
    term_forms = array(term, *(generaliser(term) for generaliser in config.ladder))
    terms_df = at_risk_docs_df.select(
        "document", inline(find_match_spans(col("text"), _TERM_PATTERN))
    )
    risky_terms_df = (
        terms_df.select("*", explode(array_compact(term_forms)).alias("form"))
        .join(disclosures_df, "form")
        .join(doc_entities_df, ["document", "entity"], "left_semi")
        .groupBy("document", "start", "end", "value")
        .agg(collect_set("form").alias("unsafe"))
        .filter(array_contains("unsafe", term))
    )
    first_safe_form = get(array_except(array_compact(term_forms), "unsafe"), 0)
    replacement = coalesce(first_safe_form, lit(REDACTION_PLACEHOLDER)).alias(
        "replacement"
    )
    span = struct("start", "end", lit(TERM_KIND).alias("kind"), replacement)
    return risky_terms_df.groupBy("document").agg(
        sort_array(collect_list(span)).alias("risky")
    )
