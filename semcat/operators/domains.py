"""Business domains of views: keyword heuristics, classifier replies, stewardship.

Keyword rules are fixed rule data (a few dozen words), so matching is a
column expression - an array of ``contains`` tests evaluated in generated code
- rather than a join. Per-view results are plain grouped aggregates with
``max_by`` for the winner.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from semcat.functions import rules
from semcat.functions.clock import ntz
from semcat.functions.names import VIEW_PARTS, fqn_part, view_fqn
from semcat.operators.catalog import latest_version_per_view
from semcat.operators.sequence import dense_sequence


# ------------------------------------------------------- domain row choice

def chosen_domain_rows(domains: DataFrame) -> DataFrame:
    """One domain row per upper-cased view: the latest confirmed one, else the newest; ties by domain_id."""
    confirmed = F.col("human_confirmed_domain").isNotNull()
    key = F.struct(confirmed.cast("int"), F.when(confirmed, F.col("confirmed_at")).otherwise(F.col("created_at")),
                   F.col("domain_id"))
    return domains.groupBy(view_fqn().alias("view_fqn")).agg(
        F.max_by(F.struct("domain_id", "human_confirmed_domain", "ai_suggested_domain"), key).alias("_d")
    ).select("view_fqn", "_d.domain_id", "_d.human_confirmed_domain", "_d.ai_suggested_domain")


def effective_domains(registry: DataFrame, domains: DataFrame) -> DataFrame:
    """Per registered view: confirmed, else suggested, else Unknown domain; steward user and role by MAX."""
    views = registry.select(view_fqn().alias("view_fqn")).distinct()
    chosen = chosen_domain_rows(domains)
    stewards = domains.groupBy(view_fqn().alias("view_fqn")).agg(
        F.max("steward_user").alias("steward_user"), F.max("steward_role").alias("steward_role"))
    out = views.join(chosen, "view_fqn", "left").join(stewards, "view_fqn", "left")
    return out.select("view_fqn",
                      F.coalesce("human_confirmed_domain", "ai_suggested_domain", F.lit("Unknown")).alias("domain"),
                      "steward_user", "steward_role")


# ------------------------------------------------------- keyword heuristics

def _keyword_hits(piece: Column, table) -> Column:
    """Array of (rank, domain, keyword) structs for every keyword contained in ``piece``."""
    hits = [F.when(piece.contains(kw), F.struct(F.lit(rank).alias("rank"), F.lit(d).alias("domain"),
                                               F.lit(kw).alias("keyword")))
            for rank, (d, kws) in enumerate(table, start=1) for kw in kws]
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


def _winner(scores: DataFrame, default_domain: str, default_conf, rounded: bool) -> DataFrame:
    """Top domain (lower rank on ties), its score, the total, and the confidence."""
    per_view = scores.groupBy("view_fqn").agg(
        F.max_by(F.struct("domain", "score"), F.struct(F.col("score"), -F.col("rank"))).alias("_top"),
        F.sum("score").alias("total_score"))
    top = F.col("_top.score")
    total = F.col("total_score")
    if rounded:
        conf = F.floor((F.lit(200) * top + total) / (F.lit(2) * total)) / F.lit(100.0)
    else:
        conf = top / total
    return per_view.select(
        "view_fqn",
        F.when(total > 0, F.col("_top.domain")).otherwise(F.lit(default_domain)).alias("domain"),
        F.coalesce(top, F.lit(0)).cast("int").alias("top_score"), total.cast("int").alias("total_score"),
        F.when(total > 0, conf.cast("double")).otherwise(F.lit(default_conf)).alias("confidence"))


def suggest_domains(view_columns: DataFrame) -> DataFrame:
    """Eight-domain keyword heuristic over view, table and column names (all versions).

    A keyword counts once per view when it occurs in the view name or in any
    table or column name of the view. Confidence is top over total rounded to
    two places; no hit gives Other at 0.3.
    """
    fqn = view_fqn()
    pieces = (view_columns.select(fqn.alias("view_fqn"), F.lower("source_table").alias("p"))
              .unionByName(view_columns.select(fqn.alias("view_fqn"), F.lower("column_name").alias("p")))
              .unionByName(view_columns.select(fqn.alias("view_fqn"), F.lower(fqn).alias("p")))
              .distinct())
    hits = (pieces.select("view_fqn", F.explode(_keyword_hits(F.col("p"), rules.DOMAIN_KEYWORDS)).alias("h"))
            .select("view_fqn", "h.rank", "h.domain", "h.keyword").distinct())
    scores = hits.groupBy("view_fqn", "rank", "domain").agg(F.count(F.lit(1)).alias("score"))
    views = pieces.select("view_fqn").distinct()
    zero = views.select("view_fqn", F.lit(99).alias("rank"), F.lit("Other").alias("domain"), F.lit(0).alias("score"))
    return _winner(scores.unionByName(zero), "Other", 0.3, rounded=True)


def suggest_domains_by_frequency(view_columns: DataFrame) -> DataFrame:
    """Ten-domain heuristic counting every (column, keyword) hit on the latest version's column names.

    Confidence is top over total, unrounded; no hit gives Finance at 0.0.
    """
    latest = latest_version_per_view(view_columns.select(*VIEW_PARTS, "version_id", "source_table", "column_name"))
    cols = latest.select(F.concat_ws(".", *VIEW_PARTS).alias("view_fqn"), "source_table",
                         F.lower("column_name").alias("c")).distinct()
    hits = cols.select("view_fqn", F.explode(_keyword_hits(F.col("c"), rules.FREQUENCY_DOMAIN_KEYWORDS)).alias("h"))
    scores = hits.groupBy("view_fqn", "h.rank", "h.domain").agg(F.count(F.lit(1)).alias("score")) \
        .select("view_fqn", "rank", "domain", "score")
    zero = cols.select("view_fqn").distinct().select(
        "view_fqn", F.lit(99).alias("rank"), F.lit("Finance").alias("domain"), F.lit(0).alias("score"))
    return _winner(scores.unionByName(zero), "Finance", 0.0, rounded=False)


# ------------------------------------------------------- classifier prompts

def build_domain_prompts(view_columns: DataFrame, max_columns: int = 60) -> DataFrame:
    """Per view, a digest of its first ``max_columns`` columns (by table, position, name) with type and role."""
    latest = latest_version_per_view(view_columns.select(*VIEW_PARTS, "version_id", "source_table", "column_name",
                                                         "data_type", "semantic_role", "ordinal_position"))
    w = Window.partitionBy("view_fqn").orderBy("source_table", "ordinal_position", "column_name")
    lines = (latest.withColumn("view_fqn", F.concat_ws(".", *VIEW_PARTS))
             .withColumn("_n", F.row_number().over(w))
             .withColumn("_count", F.count(F.lit(1)).over(Window.partitionBy("view_fqn"))))
    line = F.concat(F.lit("  "), F.col("source_table"), F.lit("."), F.col("column_name"), F.lit(" ("),
                    F.col("data_type"), F.lit(") ["), F.col("semantic_role"), F.lit("]"))
    kept = lines.filter(F.col("_n") <= max_columns).withColumn("_line", line)
    digest = kept.groupBy("view_fqn").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_n", "_line"))), lambda s: s["_line"]),
                     "\n").alias("digest"),
        F.first("_count").cast("int").alias("column_count"))
    return digest


def domain_prompt(digest: Column, view: Column) -> Column:
    """Prompt text around a digest, for a caller who sends it to a classifier."""
    return F.concat(F.lit("Classify the business domain of semantic view "), view,
                    F.lit(". Reply with JSON {domain, sub_domain, confidence, reasoning}. Columns:\n"), digest)


def resolve_domain_responses(replies: DataFrame, heuristic: DataFrame) -> DataFrame:
    """Per view, the first usable classifier reply (by attempt, time, id), else the keyword heuristic.

    Usable: status 200 and the trimmed body, cut from its first '{' to its
    last '}', parses as a JSON object. Missing fields default to Other, '' and
    0.5. No usable reply, or an empty object, takes domain and confidence
    from ``heuristic``; the method is 'heuristic' only when nothing was usable.
    """
    cut = F.regexp_extract(F.trim(F.col("body")), r"(?s)\{.*\}", 0)
    parsed = F.from_json(cut, "map<string,string>", {"allowSingleQuotes": "false"})
    r = (replies.filter(F.col("kind") == "DOMAIN")
         .select(F.upper("view_fqn").alias("view_fqn"), "attempt", "received_at", "reply_id", "http_status",
                 F.when(F.col("http_status") == 200, parsed).alias("_obj")))
    views = r.select("view_fqn").distinct()
    usable = r.filter(F.col("_obj").isNotNull()).groupBy("view_fqn").agg(
        F.min_by("_obj", F.struct("attempt", "received_at", "reply_id")).alias("_obj"))
    j = views.join(usable, "view_fqn", "left").join(
        heuristic.select("view_fqn", F.col("domain").alias("_h_domain"), F.col("confidence").alias("_h_conf")),
        "view_fqn", "left")
    obj = F.col("_obj")
    has_obj = obj.isNotNull()
    empty = has_obj & (F.size(F.map_keys(obj)) == 0)
    use_ai = has_obj & ~empty
    return j.select(
        "view_fqn",
        F.when(use_ai, F.coalesce(obj["domain"], F.lit("Other")))
        .otherwise(F.coalesce(F.col("_h_domain"), F.lit("Other"))).alias("domain"),
        F.when(use_ai, F.coalesce(obj["sub_domain"], F.lit(""))).otherwise(F.lit("")).alias("sub_domain"),
        F.when(use_ai, F.coalesce(obj["confidence"].try_cast("double"), F.lit(0.5)))
        .otherwise(F.coalesce(F.col("_h_conf"), F.lit(0.3))).alias("confidence"),
        F.when(has_obj, "ai").otherwise("heuristic").alias("method"))


def store_domain_suggestions(domains: DataFrame, suggestions: DataFrame, created_at: dt.datetime,
                             mode: str = "replace") -> DataFrame:
    """New domain table after storing one suggestion per suggested view.

    ``replace``: a suggested view's unconfirmed rows give way to one new
    suggestion row; confirmed rows and views without a suggestion are kept.
    ``upsert``: a suggested view's existing rows take the new suggestion in
    place (domain, sub-domain, confidence), keeping ids and confirmations; a
    view with no row gets a new one. New rows get ids above every existing
    id, numbered in view order.
    """
    suggested = suggestions.select("view_fqn").distinct().withColumn("_suggested", F.lit(True))
    flagged = domains.withColumn("view_fqn", view_fqn()).join(suggested, "view_fqn", "left")
    if mode == "replace":
        kept = flagged.filter(F.col("_suggested").isNull() | F.col("human_confirmed_domain").isNotNull())
        to_add = suggestions
    elif mode == "upsert":
        s = suggestions.select("view_fqn", F.col("domain").alias("_d"), F.col("sub_domain").alias("_sd"),
                               F.col("confidence").alias("_c"))
        j = flagged.join(s, "view_fqn", "left")
        hit = F.col("_d").isNotNull()
        kept = j.select(*[F.when(hit, F.col("_d")).otherwise(F.col(c)).alias(c) if c in ("domain_name",
                                                                                       "ai_suggested_domain")
                          else F.when(hit, F.col("_sd")).otherwise(F.col(c)).alias(c) if c == "sub_domain"
                          else F.when(hit, F.col("_c")).otherwise(F.col(c)).alias(c) if c == "ai_confidence_score"
                          else F.col(c) for c in flagged.columns])
        to_add = suggestions.join(domains.select(view_fqn().alias("view_fqn")).distinct(), "view_fqn", "left_anti")
    else:
        raise ValueError(f"unknown mode {mode!r}; use 'replace' or 'upsert'")
    start = domains.agg(F.max("domain_id")).first()[0] or 0
    new = dense_sequence(to_add, ["view_fqn"], "domain_id", start)
    v = F.col("view_fqn")
    new_rows = new.select(
        F.col("domain_id").cast("bigint"), F.col("domain").alias("domain_name"), "sub_domain",
        fqn_part(v, 1).alias("view_catalog"), fqn_part(v, 2).alias("view_schema"), fqn_part(v, 3).alias("view_name"),
        F.col("domain").alias("ai_suggested_domain"), F.col("confidence").alias("ai_confidence_score"),
        F.lit(None).cast("string").alias("human_confirmed_domain"), F.lit(None).cast("string").alias("steward_user"),
        ntz(created_at).alias("created_at"))
    return kept.select(*domains.columns).unionByName(new_rows, allowMissingColumns=True)


def confirm_domains(domains: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Final confirmation state per domain id after its CONFIRM_DOMAIN actions in time order.

    ``confirmations``: action_id, acted_at, actor, domain_id, confirmed_domain,
    steward_user. A blank payload value keeps the current value, which falls
    back to the suggestion (domain) or the acting user (steward).
    """
    c = confirmations.join(domains.select("domain_id").distinct(), "domain_id", "left_semi")
    blank = lambda col: F.when(F.col(col).isNull() | (F.col(col) == ""), F.lit(None)).otherwise(F.col(col))
    per_id = c.groupBy("domain_id").agg(
        F.max_by(F.struct("actor", "acted_at"), F.struct("acted_at", "action_id")).alias("_last"),
        F.min_by("actor", F.struct("acted_at", "action_id")).alias("_first_actor"),
        F.max_by(blank("confirmed_domain"),
                 F.when(blank("confirmed_domain").isNotNull(), F.struct("acted_at", "action_id"))).alias("_dom"),
        F.max_by(blank("steward_user"),
                 F.when(blank("steward_user").isNotNull(), F.struct("acted_at", "action_id"))).alias("_stew"))
    cur = domains.select("domain_id", "human_confirmed_domain", "ai_suggested_domain", "steward_user")
    j = per_id.join(cur, "domain_id")
    return j.select(
        "domain_id",
        F.coalesce("_dom", "human_confirmed_domain", "ai_suggested_domain").alias("human_confirmed_domain"),
        F.col("_last.actor").alias("confirmed_by"), F.col("_last.acted_at").alias("confirmed_at"),
        F.coalesce("_stew", "steward_user", "_first_actor").alias("steward_user"))


def apply_confirmations(domains: DataFrame, confirmed: DataFrame) -> DataFrame:
    """The domain table with confirmation results merged in by domain id."""
    upd = confirmed.select("domain_id", *(F.col(c).alias(f"_n_{c}") for c in confirmed.columns if c != "domain_id"))
    j = domains.join(upd, "domain_id", "left")
    hit = F.col("_n_confirmed_by").isNotNull() | F.col("_n_confirmed_at").isNotNull()
    cols = []
    for c in domains.columns:
        if f"_n_{c}" in j.columns:
            cols.append(F.when(hit, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


# ------------------------------------------------------- learned classifier

TOKEN_SPLIT = r"[^a-z0-9]+"


def view_tokens(view_columns: DataFrame) -> DataFrame:
    """(view_fqn, token, weight) features of each view's name and latest tables and columns.

    Tokens are the words of those names, ``kw:<keyword>`` for every domain
    keyword they contain, and ``rule:<domain>``, the keyword rule's choice on
    the same names (``rule:Other`` when no keyword hits). A word weighs as much
    as the share of views without it, since names of databases and schemas that
    all views carry tell no domain; the other features weigh 1.
    """
    latest = latest_version_per_view(view_columns.select(*VIEW_PARTS, "version_id", "source_table", "column_name"))
    fqn = F.concat_ws(".", *VIEW_PARTS)
    texts = (latest.select(fqn.alias("view_fqn"), F.lower("source_table").alias("t"))
             .unionByName(latest.select(fqn.alias("view_fqn"), F.lower("column_name").alias("t")))
             .unionByName(latest.select(fqn.alias("view_fqn"), F.lower(fqn).alias("t"))).distinct())
    words = texts.select("view_fqn", F.explode(F.split("t", TOKEN_SPLIT)).alias("token")) \
        .filter(F.length("token") > 1)
    hits = (texts.select("view_fqn", F.explode(_keyword_hits(F.col("t"), rules.DOMAIN_KEYWORDS)).alias("h"))
            .select("view_fqn", "h.rank", "h.domain", "h.keyword").distinct())
    kw = hits.select("view_fqn", F.concat(F.lit("kw:"), F.col("keyword")).alias("token"))
    per_domain = hits.groupBy("view_fqn", "rank", "domain").agg(F.count(F.lit(1)).alias("score"))
    rule = per_domain.groupBy("view_fqn").agg(
        F.max_by("domain", F.struct(F.col("score"), -F.col("rank"))).alias("_d"))
    views = texts.select("view_fqn").distinct()
    rule = views.join(rule, "view_fqn", "left").select(
        "view_fqn", F.concat(F.lit("rule:"), F.coalesce("_d", F.lit("Other"))).alias("token"))
    words = words.distinct()
    n_views = views.count()
    share = words.groupBy("token").agg((1 - F.count(F.lit(1)) / F.lit(max(n_views, 1))).alias("weight"))
    return words.join(share, "token").select("view_fqn", "token", "weight").unionByName(
        kw.unionByName(rule).distinct().withColumn("weight", F.lit(1.0)))


def learn_domain_classifier(domains: DataFrame, view_columns: DataFrame, holdout_every: int = 5,
                            smoothing: float = 1.0, rule_prior: float = 50.0) -> DataFrame:
    """Multinomial naive Bayes over name tokens, trained on steward-confirmed domains.

    The eight keyword-rule domains are the classes. The keyword rule's choice
    is a feature whose agreement with the class starts with ``rule_prior``
    pseudo-counts, and every class starts with one pseudo-view: with few
    confirmed labels the model follows the keyword rule, and as labels
    accumulate it learns where the rule goes wrong from the other tokens and
    from how often each rule choice meets each confirmed domain. Labelled views ranked ``holdout_every``,
    2x, ... by name are held out and never trained on. Training and scoring
    are grouped counts and joins on the token, so the model is a (token,
    domain) table, never collected. Output: one row per unlabelled view with
    columns, plus each held-out view.
    """
    allowed = [d for d, _ in rules.DOMAIN_KEYWORDS]
    conf = domains.filter(F.col("human_confirmed_domain").isNotNull()).groupBy(view_fqn().alias("view_fqn")).agg(
        F.max_by("human_confirmed_domain", F.struct("confirmed_at", "domain_id")).alias("label"))
    ranked = dense_sequence(conf, ["view_fqn"], "_rank")
    labelled = ranked.withColumn("held_out", (F.col("_rank") % holdout_every) == 0).drop("_rank")
    tokens = view_tokens(view_columns)
    train = labelled.filter(~F.col("held_out") & F.col("label").isin(*allowed))
    learned = tokens.join(train, "view_fqn").groupBy("token", "label").agg(F.sum("weight").alias("n"))
    spark = domains.sparkSession
    prior_rows = [(f"rule:{d}", d, float(rule_prior)) for d in allowed]
    prior = spark.createDataFrame(prior_rows, "token string, label string, n double")
    counts = learned.unionByName(prior).groupBy("token", "label").agg(F.sum("n").alias("n"))
    # per-class statistics: one row per allowed domain, so they travel as literals
    docs = {r["label"]: r["docs"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("docs")).collect()}
    mass = {r["label"]: r["m"] for r in counts.groupBy("label").agg(F.sum("n").alias("m")).collect()}
    vocab = counts.select("token").distinct().count()
    all_docs = sum(docs.values()) + len(allowed)
    info = []
    for lab in allowed:
        denom = mass.get(lab, 0.0) + smoothing * vocab
        info.append((lab, math.log((docs.get(lab, 0) + 1) / all_docs), math.log(smoothing / denom), denom))
    denom_of = F.create_map(*[x for lab, _, _, d in info for x in (F.lit(lab), F.lit(float(d)))])
    unseen_of = F.create_map(*[x for lab, _, u, _ in info for x in (F.lit(lab), F.lit(u))])
    weights = counts.select(
        "token", "label",
        (F.log((F.col("n") + smoothing) / denom_of[F.col("label")]) - unseen_of[F.col("label")]).alias("w"))
    unlabelled = (tokens.select("view_fqn").distinct()
                  .join(labelled.select("view_fqn"), "view_fqn", "left_anti")
                  .withColumn("held_out", F.lit(False)))
    targets = unlabelled.unionByName(labelled.filter("held_out").select("view_fqn", "held_out"))
    n_tokens = targets.join(tokens.groupBy("view_fqn").agg(F.sum("weight").alias("k")), "view_fqn", "left") \
        .select("view_fqn", F.coalesce("k", F.lit(0.0)).alias("k"))
    evidence = tokens.join(targets.select("view_fqn"), "view_fqn").join(weights, "token") \
        .groupBy("view_fqn", "label").agg(F.sum(F.col("weight") * F.col("w")).alias("w"))
    label_rows = F.array(*[F.struct(F.lit(lab).alias("label"), F.lit(p).alias("log_prior"),
                                    F.lit(u).alias("log_unseen")) for lab, p, u, _ in info])
    base = targets.join(n_tokens, "view_fqn").select("view_fqn", "held_out", "k", F.inline(label_rows))
    scored = base.join(evidence, ["view_fqn", "label"], "left").select(
        "view_fqn", "held_out", "label",
        (F.col("log_prior") + F.col("k") * F.col("log_unseen") + F.coalesce("w", F.lit(0.0))).alias("score"))
    rank_of = F.create_map(*[x for rank, (d, _) in enumerate(rules.DOMAIN_KEYWORDS, start=1)
                             for x in (F.lit(d), F.lit(-rank))])
    best = scored.groupBy("view_fqn", "held_out").agg(
        F.max_by("label", F.struct("score", rank_of[F.col("label")])).alias("predicted_domain"),
        F.max("score").alias("_top"),
        F.collect_list("score").alias("_all"))
    norm = F.aggregate(F.col("_all"), F.lit(0.0), lambda acc, s: acc + F.exp(s - F.col("_top")))
    return best.select("view_fqn", "predicted_domain", (F.lit(1.0) / norm).alias("confidence"), "held_out")
