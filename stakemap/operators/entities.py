"""Named entity recognition for organisations, products, dates and places in business summaries.

Names and dates are matched by regex. A name's type comes from the first rule that applies: a legal
suffix or trademark symbol, a known name from the holdings or annotations, or the nearest preceding
cue word in its sentence, as in "sells ...", "competes with ..." or "stores in ...".
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    regexp_extract_all,
    split,
    when,
)

from stakemap.functions.text import CAPITAL, WORD_CHARACTER, joined_words
from stakemap.functions.values import strip
from stakemap.operators.joins import null_safe_join, create_single_row_df, union_by_name
from stakemap.operators.mentions import count_name_mentions, select_summary_texts
from stakemap.operators.ranking import first_by
from stakemap.sources.scratch import materialize

# Company name suffixes, and words that can be followed by "of" within a name.
_COMPANY_SUFFIXES = (
    r"AG|Associates|Bank|Brands|Co\.|Company|Corp\.?|Corporation|Enterprises|GmbH|Group|Holdings|"
    r"Inc\.?|Incorporated|Industries|International|Limited|LLC|Ltd|N\.V\.|Partners|plc|S\.A\.|"
    r"Ventures"
)
_WORDS_BEFORE_OF = (
    "Bank|Department|District|Gulf|Institute|Isle|Ministry|Republic|States|University"
)

# Common words that are capitalised only because they start a sentence.
_SENTENCE_STARTERS = (
    "A|After|An|As|At|Before|By|During|For|From|In|It|Its|On|Our|Since|The|Their|These|They|This|"
    "Through|To|Today|Under|We|With"
)

# Cue words that precede names of each entity type.
_CUE_WORDS = {
    "organisation": (
        "acquired|acquisition|against|bought|clients|competes?|competitors|customers|founded by|"
        "known as|merged|owned by|partners with|rivals|spun off from|subsidiary|subsidiaries|"
        "suppliers|took over|venture with"
    ),
    "product": (
        "brands?|designs|develops|distributes|makes|manufactures|markets|offers|platforms?|"
        "produces|products|provides|sells|services"
    ),
    "place": "across|exports to|from|in|near|outside|throughout|within",
}

# World regions, which never appear as a headquarters location.
_REGIONS = (
    "Africa|Americas|Asia|Asia Pacific|Australia|Caribbean|Central America|Europe|Latin America|"
    "Middle East|North America|Oceania|South America"
)

_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
_WORDS_BEFORE_YEAR = (
    "after|before|by|during|early|fiscal|founded|from|in|late|since|through|until"
)
_PRODUCT_MARKS = '"“”®™'

_WORD_START = f"(?<!{WORD_CHARACTER})"
_WORD_END = f"(?!{WORD_CHARACTER})"
_CUE_PATTERN = f"(?:{'|'.join(_CUE_WORDS.values())}){_WORD_END}"
_ALPHANUMERIC_PATTERN = r"[\p{L}\p{M}\p{Nd}]"
_PROPER_NOUN_PATTERN = (
    rf"(?!(?:{_SENTENCE_STARTERS}) )(?:St\. )?\p{{Ll}}{{0,3}}{CAPITAL}"
    rf"(?:\.(?:\p{{Lu}}\.)++|(?:[&-]?{_ALPHANUMERIC_PATTERN}|'(?!s{_WORD_END}){_ALPHANUMERIC_PATTERN})*+)"
)
_PROPER_NAME_PATTERN = f"{_PROPER_NOUN_PATTERN}(?: (?:& |de |(?<=(?:{_WORDS_BEFORE_OF}) )of (?:the )?)?{_PROPER_NOUN_PATTERN})*+"
_COMPANY_SUFFIX_PATTERN = f",? (?:& )?(?:{_COMPANY_SUFFIXES}){_WORD_END}"
_COMPANY_PATTERN = (
    f"{_PROPER_NOUN_PATTERN}(?:(?!{_COMPANY_SUFFIX_PATTERN}) (?:& |de |of (?:the )?)?{_PROPER_NOUN_PATTERN})*+(?:{_COMPANY_SUFFIX_PATTERN})++"
    f"(?: (?<=(?:{_WORDS_BEFORE_OF}) )of {_PROPER_NAME_PATTERN})?"
)
_BRAND_PATTERN = f'["“]{_PROPER_NAME_PATTERN}["”]|{_PROPER_NAME_PATTERN}[®™]'
_YEAR_PATTERN = r"(?:1[6-9]|20)\d\d"
_DATE_PATTERN = (
    rf"(?:\d\d? )?(?:{_MONTHS}) (?:\d\d?, )?{_YEAR_PATTERN}|{_YEAR_PATTERN}-\d\d-\d\d"
    rf"|(?<=\b(?i:{_WORDS_BEFORE_YEAR}) ){_YEAR_PATTERN}(?! (?!was|has|its|this)\p{{Ll}}{{2,}}s{_WORD_END})"
)
# Match all entity types with a single pattern so that matches never overlap.
_ENTITY_PATTERN = f"{_WORD_START}(?![a-z]{{4}}| )(?:{_DATE_PATTERN}|{_BRAND_PATTERN}|{_COMPANY_PATTERN}|{_PROPER_NAME_PATTERN}){_WORD_END}"
# A clause starts at a cue word, or after a sentence that does not end in an initial or "St.".
_CLAUSE_BREAK_PATTERN = rf"\s(?:(?<!spun off )(?={_CUE_PATTERN})|(?<=[.!?]\s)(?<!\b(?:\p{{Lu}}|St)\.\s)\s*+(?={CAPITAL}))"


def extract_named_entities(
    holdings: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Extract each summary's organisations, products, dates and places, with their ``occurrences``.

    Known places are normalised to their most common spelling. ``labels`` are annotated summaries
    that supply generic product terms, such as "logic chips", which the patterns cannot detect.
    """
    texts = select_summary_texts(holdings)
    clauses = texts.select(
        "row_id", explode(split("text", _CLAUSE_BREAK_PATTERN)).alias("clause")
    )
    mentions = (
        clauses.withColumn(
            "entity", explode(regexp_extract_all("clause", lit(_ENTITY_PATTERN), 0))
        )
        .withColumns({"by_shape": _classify_by_pattern(), "by_cue": _classify_by_cue()})
        .withColumns({"name": joined_words("entity")})
        .drop("clause")
    )
    classified = null_safe_join(
        mentions, materialize(_build_gazetteer(holdings)), ["name"], "left"
    ).withColumn("entity_type", coalesce("by_shape", "known_as", "by_cue"))
    canonical_place_name = when(expr("entity_type = 'place'"), col("usual_spelling"))
    entity_counts = (
        classified.where("entity_type IS NOT NULL")
        .withColumn(
            "entity",
            coalesce(canonical_place_name, btrim("entity", lit(_PRODUCT_MARKS))),
        )
        .groupBy("row_id", "entity_type", "entity")
        .agg(count("*").alias("occurrences"))
    )
    if labels is None:
        return entity_counts
    product_counts = count_name_mentions(
        texts, _get_product_terms(labels)
    ).withColumnRenamed("name", "entity")
    return union_by_name(
        [entity_counts, product_counts.withColumn("entity_type", lit("product"))]
    )


def _classify_by_pattern() -> Column:
    entity = col("entity")
    return (
        when(entity.rlike(f"[{_PRODUCT_MARKS}]$"), "product")
        .when(entity.rlike(f"^(?:{_YEAR_PATTERN}|{_DATE_PATTERN})$"), "date")
        .when(entity.rlike(f"{_COMPANY_SUFFIX_PATTERN}|^Bank of"), "organisation")
    )


def _classify_by_cue() -> Column:
    """Classify an entity by its clause's leading cue word, unless it is itself a cue or a month."""
    entity_type = when(col("entity").rlike(f"^(?i:{_CUE_PATTERN}|{_MONTHS})$"), None)
    for type_name, cues in _CUE_WORDS.items():
        entity_type = entity_type.when(
            col("clause").rlike(f"^(?i:{cues}){_WORD_END}"), type_name
        )
    return entity_type.when(col("entity").rlike(r"^\p{Ll}"), "product")


def _build_gazetteer(holdings: DataFrame) -> DataFrame:
    """Map each company, city, country and region ``name`` to its type and most common spelling."""
    holding_entities = holdings.selectExpr(
        "stack(3, 'organisation', longname, 'place', city, 'place', country)"
    )
    regions = create_single_row_df(
        holdings.sparkSession, lit("place"), explode(lit(_REGIONS.split("|")))
    )
    spellings = (
        holding_entities.union(regions)
        .toDF("known_as", "written")
        .groupBy("known_as", "written")
        .count()
        .withColumns(
            {"name": joined_words("written"), "usual_spelling": strip("written")}
        )
    )
    canonical_spellings = first_by(
        spellings, ["name"], [-col("count"), "usual_spelling", "known_as"]
    )
    return canonical_spellings.select("name", "known_as", "usual_spelling")


def _get_product_terms(labels: DataFrame) -> DataFrame:
    """Return lower-case phrases labelled as products more than once and by majority vote."""
    return (
        labels.selectExpr("inline(entities)")
        .where("entity = lower(entity)")
        .groupBy(joined_words("entity").alias("name"))
        .agg(
            expr("count_if(entity_type = 'product') AS votes"),
            expr("count(1) AS marks"),
        )
        .where("votes > 1 AND 2 * votes > marks")
    )
