"""Resolution suggestions by TF-IDF similarity of ticket summaries.

Documents are long (document, term, weight) tables, never dense vectors:

* the vocabulary is a grouped count over exploded terms (bounded to 5000 terms,
  so it can be broadcast);
* cosine similarity is a join of query and knowledge-base postings on the term
  followed by a sum per pair, so only pairs that share a term are touched;
* the best entries per ticket come from a ranking window with a row-number
  limit, which Spark applies per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse import config as C
from deskpulse.functions import sla as S
from deskpulse.functions.bind import bound
from deskpulse.functions.text import strip_blank
from deskpulse.operators.tickets import join_on_ticket


def useful_note(note: Column) -> Column:
    """A note that tells how a ticket was fixed (long enough and not boilerplate)."""
    n = F.lower(note)
    return (
        (F.length(n) >= 20)
        & ~n.isin(*C.JUNK_NOTES)
        & ~(n.contains("advise user") & (F.length(n) < 30))
    )


def knowledge_base(merged: DataFrame) -> DataFrame:
    """Closed tickets with useful notes, one per distinct note: the ticket with the
    latest data year, then the smallest row number. Empty below MIN_KB_ROWS entries."""
    closed = merged.where(~S.is_open_status(F.col("status"))).select(
        "data_year", "incident_id", "row_num", "category", "closed_at",
        strip_blank(F.col("resolution_note")).alias("note"), strip_blank(F.col("summary")).alias("summary"))
    closed = closed.where(F.col("note").isNotNull() & F.col("summary").isNotNull() & useful_note(F.col("note")))
    best = closed.groupBy("note").agg(F.max(F.struct(
        F.col("data_year"), (-F.col("row_num")).alias("neg_row"), "incident_id", "summary", "category",
        "closed_at")).alias("b"))
    kb = best.select(
        F.col("b.data_year").alias("data_year"), F.col("b.incident_id").alias("incident_id"), "note",
        F.col("b.summary").alias("summary"), F.col("b.category").alias("category"),
        F.coalesce(F.date_format("b.closed_at", "yyyy-MM-dd"), F.lit("")).alias("closed_day"))
    if kb.limit(C.MIN_KB_ROWS).count() < C.MIN_KB_ROWS:
        return kb.limit(0)
    return kb


def terms(text: Column, stop_words: list[str]) -> Column:
    """Unigrams and bigrams of the lower-cased runs of 2+ word characters, stop words removed."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"(?U)\w\w+"), 0)
    if stop_words:
        stop = F.array(*[F.lit(w) for w in stop_words])
        tokens = F.filter(tokens, lambda t: ~F.array_contains(stop, t))

    def with_pairs(words: Column) -> Column:
        n = F.size(words)
        pairs = F.when(n >= 2, F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.concat(
            F.try_element_at(words, i), F.lit(" "), F.try_element_at(words, i + 1)))).otherwise(
            F.array().cast("array<string>"))
        return F.concat(words, pairs)

    return bound(tokens, with_pairs)


def term_counts(docs: DataFrame, doc_key: list[str], text: str, stop_words: list[str]) -> DataFrame:
    """(doc key..., term, tf) for every term occurrence count of each document."""
    return docs.select(*doc_key, F.explode(terms(F.col(text), stop_words)).alias("term")).groupBy(
        *doc_key, "term").agg(F.count(F.lit(1)).alias("tf"))


def vocabulary(kb: DataFrame, stop_words: list[str]) -> DataFrame:
    """Terms in at least two entries, the 5000 most frequent, with smoothed idf."""
    tf = term_counts(kb, ["note"], "summary", stop_words)
    n_docs = kb.count()
    per_term = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total")).where(
        F.col("df") >= C.VOCAB_MIN_DF)
    top = per_term.orderBy(F.desc("total"), "term").limit(C.VOCAB_MAX_TERMS)
    return top.withColumn("idf", F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0)


def normalised_weights(tf: DataFrame, vocab: DataFrame, doc_key: list[str]) -> DataFrame:
    """tf x idf over vocabulary terms, divided by the document's Euclidean length.

    The vocabulary is at most VOCAB_MAX_TERMS rows, so it is broadcast."""
    raw = tf.join(F.broadcast(vocab.select("term", "idf")), "term").withColumn("raw", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(*doc_key)))
    return raw.select(*doc_key, "term", (F.col("raw") / norm).alias("weight"))


def kb_weights(kb: DataFrame, vocab: DataFrame, stop_words: list[str]) -> DataFrame:
    return normalised_weights(term_counts(kb, ["note"], "summary", stop_words), vocab, ["note"])


def query_tickets(open_view: DataFrame) -> DataFrame:
    s = F.col("summary")
    return open_view.where(s.isNotNull() & (strip_blank(s) != "")).select(
        "data_year", "incident_id", "category", "summary")


def _pair_cosines(q_w: DataFrame, k_w: DataFrame) -> DataFrame:
    """Sum of weight products over shared terms, per (ticket, entry)."""
    return q_w.join(k_w.withColumnRenamed("weight", "kweight"), "term").groupBy(
        "data_year", "incident_id", "note").agg(F.sum(F.col("weight") * F.col("kweight")).alias("cosine"))


def _fillers(queries: DataFrame, kb: DataFrame) -> DataFrame:
    """Entries that can enter a ticket's top list with zero cosine: the first
    SIMILAR_TOP_K entries by note overall and within the ticket's category."""
    k = C.SIMILAR_TOP_K
    w = Window.partitionBy("category").orderBy("note")
    same_cat = kb.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).select(
        "category", "note")
    # The first k notes overall: at most k values, carried as a literal array.
    first = [r["note"] for r in kb.orderBy("note").limit(k).select("note").collect()]
    by_cat = queries.join(F.broadcast(same_cat), "category").select("data_year", "incident_id", "note")
    overall = queries.select("data_year", "incident_id",
                             F.explode(F.array(*[F.lit(n) for n in first]).cast("array<string>")).alias("note"))
    return by_cat.unionByName(overall)


def similar_entries(queries: DataFrame, kb: DataFrame, q_w: DataFrame, k_w: DataFrame,
                    candidates: DataFrame | None = None) -> DataFrame:
    """The SIMILAR_TOP_K best entries per ticket: score = cosine + bonus for the same
    category, ties by note. ``candidates`` (ticket, note) pairs restrict the search;
    by default every pair sharing a term is scored exactly."""
    keys = ["data_year", "incident_id", "note"]
    fillers = _fillers(queries, kb)
    if candidates is None:
        # Every pair sharing a term is scored; a filler without a shared term has cosine 0.
        pairs = _pair_cosines(q_w, k_w).unionByName(fillers.withColumn("cosine", F.lit(0.0))).groupBy(
            *keys).agg(F.max("cosine").alias("cosine"))
    else:
        # Only the given pairs (and the fillers) are scored, each exactly over all its terms.
        wanted = candidates.select(*keys).unionByName(fillers).distinct()
        sums = join_on_ticket(wanted, q_w).join(k_w.withColumnRenamed("weight", "kweight"), ["note", "term"]).groupBy(
            *keys).agg(F.sum(F.col("weight") * F.col("kweight")).alias("cosine"))
        pairs = join_on_ticket(wanted, sums, "left", keys=tuple(keys)).withColumn(
            "cosine", F.coalesce("cosine", F.lit(0.0)))
    pairs = join_on_ticket(pairs, queries.select("data_year", "incident_id", F.col("category").alias("q_cat"))).join(
        kb.select("note", F.col("category").alias("kb_cat")), "note")
    pairs = pairs.withColumn("score", F.col("cosine") + F.when(
        F.col("q_cat").eqNullSafe(F.col("kb_cat")) & F.col("q_cat").isNotNull(), F.lit(C.SAME_CATEGORY_BONUS))
        .otherwise(F.lit(0.0)))
    w = Window.partitionBy("data_year", "incident_id").orderBy(F.desc("score"), F.asc("note"))
    return pairs.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= C.SIMILAR_TOP_K).select(
        "data_year", "incident_id", F.col("pos").cast("int"), F.col("note").alias("kb_note"), "cosine", "score")


def champion_candidates(q_w: DataFrame, k_w: DataFrame, kb: DataFrame, per_term: int) -> DataFrame:
    """(ticket, entry) pairs where the entry is a champion of one of the ticket's terms: among
    the ``per_term`` entries of its category in which the term weighs most.

    A ticket thus meets at most terms x categories x ``per_term`` entries, however many the
    knowledge base holds. Categories keep their own champions because a shared category
    adds to the score."""
    w = Window.partitionBy("term", "category").orderBy(F.desc("weight"), F.asc("note"))
    champions = k_w.join(kb.select("note", "category"), "note").withColumn("_r", F.row_number().over(w)).where(
        F.col("_r") <= per_term)
    return q_w.join(champions.select("note", "term"), "term").select("data_year", "incident_id", "note").distinct()


def suggestions(top: DataFrame, kb: DataFrame, tickets: DataFrame) -> DataFrame:
    """Up to three distinct resolutions per ticket, walking its top list in order and
    skipping a note whose key (lower-cased, trimmed, first 60 characters) was kept."""
    entries = top.join(kb.select(F.col("note").alias("kb_note"), F.col("summary").alias("kb_summary"),
                                 F.col("category").alias("similar_category"), "closed_day"), "kb_note")
    entries = entries.withColumn("_key", F.substring(strip_blank(F.lower(F.col("kb_note"))), 1, C.NOTE_KEY_CHARS))
    first_of_key = Window.partitionBy("data_year", "incident_id", "_key").orderBy("pos")
    entries = entries.withColumn("_k", F.row_number().over(first_of_key)).where(F.col("_k") == 1)
    w = Window.partitionBy("data_year", "incident_id").orderBy("pos")
    kept = entries.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= C.SUGGESTIONS_PER_TICKET)
    kept = join_on_ticket(kept, tickets.select("data_year", "incident_id", "summary", "category", "breach_risk",
                                               "risk_level"))
    score = S.half_even(F.col("score"), 3)
    return kept.select(
        "data_year", "incident_id", F.col("rank").cast("int"), F.substring("summary", 1, 100).alias("summary_100"),
        F.col("category").alias("issue_type"), "breach_risk", "risk_level", F.col("kb_note").alias("resolution"),
        score.alias("score"),
        F.when(score > 0.5, F.lit("HIGH")).when(score > 0.3, F.lit("MEDIUM")).otherwise(F.lit("LOW")).alias(
            "confidence"),
        F.substring("kb_summary", 1, 80).alias("similar_to"), "similar_category",
        F.col("closed_day").alias("similar_closed"),
    )
