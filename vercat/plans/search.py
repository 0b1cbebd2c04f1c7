"""Weighted English text search over the latest dataset documents.

A document's term vector concatenates four weighted parts: title (A),
keywords joined by commas (A), themes joined by commas (D) and description
(C). Text is split into runs of letters and digits and lower-cased; stop words
are dropped but keep their positions; words of letters only are stemmed.
Concatenation shifts each part's positions by the largest position kept
before it. A null description makes the whole vector null.

Tokenizing, stop words and position arithmetic run as JVM array functions.
The Python stemmer gets each distinct word once per batch of documents, or once in
all where words are counted and joined with their lexemes. Queries are matched per distinct term set (many
requests repeat a query), in cells of documents by term sets
(``operators/term_sets.py``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vercat.functions.stem import STOP_WORDS, stem_arrays, stem_series
from vercat.operators.term_sets import best_matches, label_counts
from vercat.plans.catalog import Catalog
from vercat.plans.views import latest_winners
from vercat.session import materialize

WORD_PATTERN = r"[\p{L}\p{N}]+"
NO_DIGIT = r"^\P{N}+$"

# Score of one occurrence of a term, by the weight of the part it occurs in.
WEIGHT_SCORES = {"A": 10, "B": 4, "C": 2, "D": 1}

TOKENS = "array<struct<word:string,pos:int,weight:string>>"


# Snowball English stems of a batch of distinct lower-case words.
stem_words = F.pandas_udf(stem_series, T.StringType())
# The same for the words of whole documents; null words stay null.
stem_lists = F.arrow_udf(stem_arrays, T.ArrayType(T.StringType()))


def is_stop_word(word: Column) -> Column:
    """True for the English stop words (planned as a hash-set lookup)."""
    return word.isin(*sorted(STOP_WORDS))


def words(text: Column) -> Column:
    """Runs of letters and digits, then lower-cased, in order; null text gives null.

    Lower case can bring a mark that is no letter (``İ`` does), so the text is split first.
    """
    return F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), F.lower)


def _kept(tokens: Column, offset: Column, weight: str) -> Column:
    """``array<struct<word, pos, weight>>`` of the non-stop words, positions shifted."""
    entries = F.transform(tokens, lambda w, i: F.struct(
        w.alias("word"), (i + 1 + offset).cast("int").alias("pos"), F.lit(weight).alias("weight")))
    return F.filter(entries, lambda e: ~is_stop_word(e["word"]))


def _last_pos(entries: Column, offset: Column) -> Column:
    """Largest position in ``entries``, or ``offset`` when there is none."""
    return F.coalesce(F.array_max(F.transform(entries, lambda e: e["pos"])), offset)


def document_text(cat: Catalog) -> DataFrame:
    """``identifier, title, keywords, themes, description`` of every latest winner.

    Keywords and themes are each version's distinct linked names, sorted, each
    once; a version that is latest on several portals is indexed once.
    """
    winners = latest_winners(cat).select("identifier").distinct()
    kw = cat.keywords.groupBy("identifier").agg(F.array_join(F.sort_array(F.collect_list("keyword")), ",").alias("keywords"))
    th = cat.themes.groupBy("identifier").agg(F.array_join(F.sort_array(F.collect_list("theme")), ",").alias("themes"))
    content = cat.first_records.select("identifier", "title", "description")
    return (winners.join(content, "identifier")
            .join(kw, "identifier", "left")
            .join(th, "identifier", "left")
            .select("identifier", "title", F.coalesce("keywords", F.lit("")).alias("keywords"),
                    F.coalesce("themes", F.lit("")).alias("themes"), "description"))


def with_tokens(texts: DataFrame) -> DataFrame:
    """``identifier, tokens``: each document's kept words in order, as ``array<struct<word, pos, weight>>``.

    ``texts`` holds ``identifier, title, keywords, themes, description``.
    Documents with a null description have null tokens (their vector is null).
    """
    t = _kept(words(F.col("title")), F.lit(0), "A")
    staged = texts.select("identifier", "keywords", "themes", "description", t.alias("_t"))
    staged = staged.withColumn("_m", _last_pos(F.col("_t"), F.lit(0)))
    staged = staged.withColumn("_k", _kept(words(F.col("keywords")), F.col("_m"), "A"))
    staged = staged.withColumn("_m", _last_pos(F.col("_k"), F.col("_m")))
    staged = staged.withColumn("_h", _kept(words(F.col("themes")), F.col("_m"), "D"))
    staged = staged.withColumn("_m", _last_pos(F.col("_h"), F.col("_m")))
    staged = staged.withColumn("_d", _kept(words(F.col("description")), F.col("_m"), "C"))
    empty = F.array().cast(TOKENS)
    entries = F.concat(*[F.coalesce(F.col(c), empty) for c in ("_t", "_k", "_h", "_d")])
    return staged.select("identifier", F.when(F.col("description").isNotNull(), entries).alias("tokens"))


def token_entries(texts: DataFrame) -> DataFrame:
    """``identifier, word, pos, weight`` for every kept word of every document with a description."""
    return (with_tokens(texts.where(F.col("description").isNotNull())).select("identifier", F.explode("tokens").alias("_x"))
            .select("identifier", F.col("_x.word").alias("word"), F.col("_x.pos").alias("pos"),
                    F.col("_x.weight").alias("weight")))


def lexicon(word_rows: DataFrame) -> DataFrame:
    """``word, lexeme`` for each distinct word: stemmed unless it has a digit."""
    vocab = word_rows.select("word").distinct()
    return vocab.select("word", F.when(F.col("word").rlike(NO_DIGIT), stem_words(F.col("word")))
                        .otherwise(F.col("word")).alias("lexeme"))


def document_vectors(texts: DataFrame) -> DataFrame:
    """``identifier, vector``: each document's lexemes with position and weight, in order of position.

    Words are stemmed where the document lies, each distinct word of a batch once, so no
    word is shuffled. The vector is null when the description is null.
    """
    tokens = with_tokens(texts)
    stems = stem_lists(F.transform(F.coalesce("tokens", F.array().cast(TOKENS)), lambda t: F.when(t["word"].rlike(NO_DIGIT), t["word"])))
    return tokens.withColumn("_stems", stems).select("identifier", F.transform("tokens", lambda t, i: F.struct(
        F.coalesce(F.get("_stems", i), t["word"]).alias("lexeme"), t["pos"].alias("pos"), t["weight"].alias("weight"))).alias("vector"))


def lexeme_entries(texts: DataFrame) -> DataFrame:
    """``identifier, lexeme, pos, weight`` for every kept word of every document."""
    return document_vectors(texts).select("identifier", F.explode("vector").alias("_x")).select("identifier", "_x.lexeme", "_x.pos", "_x.weight")


def search_vectors(cat: Catalog) -> DataFrame:
    """One row per latest document: ``id, portal, identifier, vector``.

    ``vector`` is ``array<struct<lexeme, pos, weight>>`` sorted by lexeme and
    position; it is null when the description is null and empty when no word
    is kept.
    """
    vectors = document_vectors(document_text(cat)).select("identifier", F.sort_array("vector").alias("vector"))
    latest = latest_winners(cat).select("portal", "identifier")
    return (latest.join(cat.version_ids, "identifier").join(vectors, "identifier")
            .select("id", "portal", "identifier", "vector"))


def search_vector_rows(cat: Catalog) -> DataFrame:
    """The term vectors as rows: ``identifier, position, lexeme, weight``, one per kept word."""
    return lexeme_entries(document_text(cat)).select("identifier", F.col("pos").alias("position"), "lexeme", "weight")


def search_postings(texts: DataFrame) -> DataFrame:
    """``lexeme, identifier, weight, tf``: positions per lexeme and weight of each document.

    ``texts`` are ``document_text`` rows. Words are counted per document before
    they meet their lexemes, so a common word moves once per document.
    """
    counted = token_entries(texts).groupBy("identifier", "word", "weight").agg(F.count(F.lit(1)).alias("_n"))
    return (counted.join(lexicon(counted), "word").groupBy("lexeme", "identifier", "weight")
            .agg(F.sum("_n").alias("tf")))


def query_terms(requests: DataFrame) -> DataFrame:
    """``request_id, terms``: the sorted distinct lexemes of each query with at least one."""
    staged = requests.select("request_id", F.filter(words(F.col("query")), lambda w: ~is_stop_word(w)).alias("_w"))
    rows = staged.select("request_id", F.explode("_w").alias("word"))
    lexemes = rows.join(lexicon(rows), "word").select("request_id", "lexeme")
    return lexemes.groupBy("request_id").agg(F.sort_array(F.collect_set("lexeme")).alias("terms"))


def _weight_score() -> Column:
    expr = None
    for weight, score in WEIGHT_SCORES.items():
        expr = (F.when(F.col("weight") == weight, F.lit(score)) if expr is None
                else expr.when(F.col("weight") == weight, F.lit(score)))
    return expr.otherwise(F.lit(0))


def lexeme_scores(postings: DataFrame) -> DataFrame:
    """``lexeme, identifier, score``: the weighted count of each lexeme in each identifier."""
    return (postings.groupBy("lexeme", "identifier")
            .agg(F.sum(F.col("tf") * _weight_score()).cast("long").alias("score")))


def scored_documents(term_sets: DataFrame, postings: DataFrame) -> DataFrame:
    """``identifier, lexemes, scores``: each document's weighted counts of the lexemes that any set asks for."""
    asked = term_sets.select(F.explode("terms").alias("lexeme")).distinct()
    scores = lexeme_scores(postings.join(asked, "lexeme", "left_semi").repartition("identifier"))
    return (scores.groupBy("identifier").agg(F.collect_list(F.struct("lexeme", "score")).alias("_s"))
            .select("identifier", F.col("_s.lexeme").alias("lexemes"), F.col("_s.score").alias("scores")))


def search_datasets(requests: DataFrame, postings: DataFrame, k: int = 10) -> DataFrame:
    """``request_id, rank, identifier, score``: the ``k`` best matches of each request.

    Ranked by score descending, then identifier ascending, once per distinct
    term set; requests join only the ``k`` winners. Matches are ranked where they
    are found, so no list of all matches is ever written.
    """
    terms = materialize(query_terms(requests))
    term_sets = terms.select("terms").distinct()
    matches = best_matches(materialize(scored_documents(term_sets, postings)), term_sets, k)
    w = Window.partitionBy("terms").orderBy(F.col("score").desc(), F.col("identifier").asc())
    best = matches.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (terms.join(best, "terms")
            .select("request_id", F.col("rank").cast("int").alias("rank"), "identifier", "score"))


def search_with_facets(requests: DataFrame, postings: DataFrame, theme_links: DataFrame) -> DataFrame:
    """``request_id, theme, dataset_count``: matching identifiers per theme, all matches counted."""
    terms = materialize(query_terms(requests))
    term_sets = terms.select("terms").distinct()
    themes = theme_links.groupBy("identifier").agg(F.collect_list("theme").alias("labels"))
    documents = materialize(scored_documents(term_sets, postings).join(themes, "identifier"))
    per_set = label_counts(documents, term_sets)
    return terms.join(per_set, "terms").select("request_id", F.col("label").alias("theme"), F.col("n").alias("dataset_count"))
