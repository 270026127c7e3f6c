"""Detect each repository file's license from its own text or its nearest licensed ancestor folder.

Headers and license files are matched to templates by cosine similarity of sparse TF-IDF vectors,
computed as a join on terms. IDF is based on the number of licenses that use a term, so terms that
distinguish licenses weigh most and a file's result is independent of the corpus. Only built-in
Spark functions are used.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    from_json,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    log1p,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from starlift.llm.expressions import let, text_or_empty
from starlift.llm.license_templates import BARE_LICENSE_NAMES, PROPRIETARY, TEMPLATES
from starlift.llm.rows import repartition_if_small
from starlift.operators.joins import lookup_join
from starlift.workspace import materialize

UNRECOGNIZED = "NOASSERTION"
LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w-]+|\.lesser)?(\.(txt|md|rst))?$"
)
# A passage must contain one of these keywords to be a candidate license notice.
LICENSE_KEYWORDS = (
    "licen",
    "rights",
    "permission",
    "distribut",
    "released",
    "public domain",
    "cc by",
    "cc0",
)

_TERM_PATTERN = r"\p{L}++|[0-9]++(?:\.[0-9]++)?"
# Delimiters for sentences, paragraphs within a comment, and whole comments or paragraphs.
_PASSAGE_DELIMITERS = (r"\n|(?<=[.!?]) ", r"\n[^\p{L}\p{N}\n]*+\n", r"\n[ \t\r]*+\n")
_FILE_COLUMNS = ("doc_id", "repo", "path")


def scan_licenses(
    files: DataFrame,
    *,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Detect the license for each row of `doc_id`, `repo`, `path` and `text`.

    Returns `doc_id`, `repo` and `path`, plus:

    - `license`: an SPDX identifier, or null if no license applies
    - `origin`: `header`, `license_file` (the row is itself a license file) or `inherited`
    - `similarity`: the cosine similarity to the matched template
    - `license_path`: the file in which the license was found

    A header is any sentence, paragraph or comment that contains a keyword, anywhere in the text.
    A word sequence matching a template other than a bare name also counts, regardless of context.
    A license file is also compared as a whole. Among multiple matches in a file or folder, a license
    grant takes precedence over "all rights reserved", then the longest match, then the last by name.
    An unmatched license file is `NOASSERTION` and overrides license files in ancestor folders.

    A null or empty text has no header. A null `repo` is treated as a separate repository, and a file
    with a null `path` inherits nothing. Rows with the same id, repository and path all get the best
    match among them. Other columns are ignored.
    """
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    is_license_file = coalesce(
        try_element_at(path_parts, lit(-1)).rlike(LICENSE_FILE_PATTERN), lit(False)
    )
    file_passages = repartition_if_small(files.select(*_FILE_COLUMNS, "text")).select(
        *_FILE_COLUMNS,
        F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))).alias("folder"),
        is_license_file.alias("declares"),
        _extract_passages(
            text_or_empty(),
            is_license_file,
            keywords,
            _build_template_pattern(templates),
        ).alias("passages"),
    )
    file_passages = materialize(file_passages, "files")
    matches = materialize(
        _find_best_matches(file_passages, templates, min_similarity), "matches"
    )

    unrecognized = _build_finding(lit(UNRECOGNIZED), lit(None).cast("double"), lit(0.0))
    direct_finding = coalesce("own", when(col("declares"), unrecognized))
    scanned_files = lookup_join(
        file_passages.drop("passages"), matches, _FILE_COLUMNS
    ).withColumn("own", direct_finding)
    scanned_files = materialize(scanned_files, "scanned")
    folder_licenses = materialize(_resolve_inherited_licenses(scanned_files), "folders")

    finding = coalesce("own", "inherited")
    origin = (
        when(col("declares"), "license_file")
        .when(isnotnull("own"), "header")
        .when(isnotnull("inherited"), "inherited")
    )
    return lookup_join(scanned_files, folder_licenses, ["repo", "folder"]).select(
        *_FILE_COLUMNS,
        finding.license.alias("license"),
        origin.alias("origin"),
        finding.similarity.alias("similarity"),
        finding.path.alias("license_path"),
    )


def _build_template_pattern(templates: Sequence[tuple[str, str]]) -> str:
    """Build a regex matching template terms across lines and comment markers, longest first."""
    notices = (text.lower() for _, text in templates if text not in BARE_LICENSE_NAMES)
    phrases = {
        tuple(re.findall(r"[^\W\d_]+|\d+(?:\.\d+)?", text)) for text in notices
    } - {()}
    phrases = [
        list(map(re.escape, terms))
        for terms in sorted(phrases, key=lambda terms: (-len(terms), terms))
    ]
    first_terms = "|".join(sorted({terms[0] for terms in phrases}))
    alternatives = "|".join(r"[^\p{L}\p{N}]*+".join(terms) for terms in phrases)
    # The leading lookahead skips the long alternation at most positions. The trailing one
    # prevents MIT-0 from matching as MIT.
    return rf"\b(?={first_terms})(?:{alternatives})(?![-.]?[\p{{L}}\p{{N}}])"


def _extract_passages(
    text: Column,
    is_license_file: Column,
    keywords: Sequence[str],
    template_pattern: str,
) -> Column:
    keyword_array = lit(list(keywords))

    def has_keyword(passage: Column) -> Column:
        return let(
            lower(passage),
            lambda lowered: exists(keyword_array, lambda kw: lowered.contains(kw)),
        )

    passages = concat(*(split(text, delimiter) for delimiter in _PASSAGE_DELIMITERS))
    template_matches = regexp_extract_all(lower(text), lit(template_pattern), 0)
    candidates = concat(F.filter(passages, has_keyword), template_matches)
    headers = when(has_keyword(text), candidates).otherwise(array())
    return array_distinct(
        concat(headers, when(is_license_file, array(text)).otherwise(array()))
    )


def _explode_terms(text_col: str) -> Column:
    return explode(regexp_extract_all(lower(text_col), lit(_TERM_PATTERN), 0)).alias(
        "term"
    )


def _sublinear_tf() -> Column:
    return (1 + log(count("*"))).alias("frequency")


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of `term`, `idf` and `postings` (L2-normalized template weights)."""
    template_pairs = from_json(lit(json.dumps(list(templates))), "array<array<string>>")
    templates_df = spark.range(0, 1, 1, 1).select(
        posexplode(template_pairs).alias("template", "pair")
    )
    templates_df = templates_df.withColumns(
        {"license": col("pair")[0], "text": col("pair")[1]}
    )
    terms = templates_df.select("template", "license", _explode_terms("text"))

    doc_freq = size(collect_set("license").over(Window.partitionBy("term")))
    weight = col("frequency") * col("idf")
    normalized_weight = weight / sqrt(
        F.sum(weight * weight).over(Window.partitionBy("template"))
    )
    return (
        terms.groupBy("template", "license", "term")
        .agg(_sublinear_tf())
        .withColumn("idf", _compute_unseen_idf(templates) - log1p(doc_freq))
        .withColumn("unit", normalized_weight)
        .groupBy("term", "idf")
        .agg(collect_list(struct("template", "license", "unit")).alias("postings"))
    )


def _compute_unseen_idf(templates: Sequence[tuple[str, str]]) -> float:
    """Return the smoothed inverse document frequency of a term that appears in no license."""
    return 1 + math.log1p(len(dict(templates)))


def _find_best_matches(
    file_passages: DataFrame,
    templates: Sequence[tuple[str, str]],
    min_similarity: float,
) -> DataFrame:
    """Return each matched file's best finding as `own`. All steps reuse one shuffle by file."""
    passage_key = (*_FILE_COLUMNS, "passage")
    passages = file_passages.select(
        *_FILE_COLUMNS, explode("passages").alias("text")
    ).repartition(*_FILE_COLUMNS)
    distinct_passages = passages.distinct().withColumn("passage", xxhash64("text"))
    template_index = broadcast(
        _build_template_index(file_passages.sparkSession, templates)
    )
    weight = col("frequency") * coalesce("idf", lit(_compute_unseen_idf(templates)))
    vectors = (
        distinct_passages.select(*passage_key, _explode_terms("text"))
        .groupBy(*passage_key, "term")
        .agg(_sublinear_tf())
        .join(template_index, "term", "left")
        .withColumn(
            "norm", sqrt(F.sum(weight * weight).over(Window.partitionBy(*passage_key)))
        )
        .select(*passage_key, "norm", weight.alias("weight"), inline("postings"))
    )
    cosine = F.round(F.sum(col("weight") * col("unit")) / col("norm"), 9)
    best_per_passage = (
        vectors.groupBy(*passage_key, "norm", "template", "license")
        .agg(cosine.alias("similarity"))
        .filter(col("similarity") >= min_similarity)
        .groupBy(*passage_key, "norm")
        .agg(F.max(struct("similarity", "license")).alias("best"))
    )
    best = col("best")
    finding = _build_finding(
        best.license, best.similarity, F.round(best.similarity * col("norm"), 6)
    )
    return best_per_passage.groupBy(*_FILE_COLUMNS).agg(F.max(finding).alias("own"))


def _build_finding(spdx: Column, similarity: Column, evidence: Column) -> Column:
    """Build a struct for a license found at `path`, ordered so that `max` picks the best finding."""
    return struct(
        (~spdx.isin(PROPRIETARY, UNRECOGNIZED)).alias("grants"),
        evidence.alias("evidence"),
        spdx.alias("license"),
        similarity.alias("similarity"),
        "path",
    )


def _resolve_inherited_licenses(scanned_files: DataFrame) -> DataFrame:
    """Return the `inherited` license for each `repo` and `folder`.

    Ancestors are expanded once per folder rather than once per file.
    """
    declared_licenses = scanned_files.filter("declares").groupBy(
        "repo", col("folder").alias("ancestor")
    )
    folders = (
        scanned_files.filter(isnotnull("folder")).select("repo", "folder").distinct()
    )
    depths = folders.withColumn("depth", explode(sequence(lit(0), size("folder"))))
    ancestors = depths.withColumn("ancestor", F.slice("folder", 1, col("depth")))
    declared_licenses = declared_licenses.agg(F.max("own").alias("own"))
    ancestor_licenses = lookup_join(
        ancestors, declared_licenses, ["repo", "ancestor"], "inner"
    )
    return ancestor_licenses.groupBy("repo", "folder").agg(
        max_by("own", "depth").alias("inherited")
    )
