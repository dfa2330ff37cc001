"""Reply-forest jobs: edges, keyword seeds and the keyword depth walk.

The keyword depth job asks how far up a reply chain a comment that
mentions chosen words sits. Every matching comment (a seed) starts a
walker; all seeds count as visited from the start. In round d a walker
moves to its parent and stops, with distance d, when the parent is not a
comment in the table or was already reached by some walk in fewer hops.
Walkers still moving after `max_depth` rounds are capped.

Equivalently, with first(v) the fewest hops from any seed up to v, a
seed's distance is the smallest d >= 1 where its d-th ancestor v_d is
missing or first(v_d) < d.

The walk runs as two Spark loops over distinct names, each taking about
log2(max_depth) rounds instead of one round per hop:

1. Pointer doubling with a running minimum computes first(v) for every
   name within `max_depth` hops above a seed.
2. Walkers that meet in a node continue together, so a node either
   passes its walkers on to its parent (when the parent's level is one
   more) or stops them. Pointer jumping follows those links to give
   every seed its stop round.

Each round's result is checkpointed to the shared checkpoint folder, so
the plan does not grow with the number of rounds and a lost executor
only repeats the current round.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadscope.functions.columns import safe_ratio, utc_month, utc_year
from threadscope.functions.keywords import DEFAULT_WORDS, body_matches
from threadscope.session import checkpoint, checkpoint_and_test

DEFAULT_MAX_DEPTH = 100


def reply_edges(comments: DataFrame) -> DataFrame:
    """(name, parent_id): one row per distinct name, parent = smallest non-null parent_id."""
    return comments.groupBy("name").agg(F.min("parent_id").alias("parent_id"))


def comment_nodes(comments: DataFrame, words: Iterable[str] = DEFAULT_WORDS,
                  single_line_only: bool = True) -> DataFrame:
    """One row per comment name with its parent and whether it is a keyword seed.

    When the input has them, also carries the smallest link_id,
    community and created_utc among the name's rows. The keyword test
    runs in a projection before the aggregate, so bodies are dropped
    before the (sort-based, because of string minimums) aggregation and
    its shuffle by name.
    """
    extras = [c for c in ("link_id", "community", "created_utc") if c in comments.columns]
    flagged = comments.select("name", "parent_id", *extras,
                              body_matches("body", list(words), single_line_only).alias("_hit"))
    aggs = [F.min("parent_id").alias("parent_id"), F.bool_or("_hit").alias("is_seed")]
    aggs += [F.min(c).alias(c) for c in extras]
    return flagged.groupBy("name").agg(*aggs)


def keep_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose `key` is in `keys`; adaptive execution picks the join from the measured sizes."""
    return rows.join(keys.select(key).distinct(), key, "left_semi")


def left_join_where_set(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Left join on `key` in which rows without a key get one of their own.

    Rows hold a unique `name`. Null keys would all go to one task; the
    stand-ins spread evenly and, starting with a zero character, match nothing.
    """
    keyed = rows.withColumn("_key", F.coalesce(key, F.concat(F.lit("\0"), "name")))
    return keyed.join(other.withColumnRenamed(key, "_key"), "_key", "left").drop("_key")


def keyword_comments(comments: DataFrame, words: Iterable[str] = DEFAULT_WORDS,
                     single_line_only: bool = True) -> DataFrame:
    """(name, parent_id) of every seed: a name with a row whose body matches the keyword rule.

    The matching names are found first; only their rows are then grouped
    to pick each name's smallest parent, so the rest of the table is
    scanned but never shuffled.
    """
    hits = comments.where(body_matches("body", list(words), single_line_only)).select("name")
    rows = keep_keys(comments.select("name", "parent_id"), hits, "name")
    return rows.groupBy("name").agg(F.min("parent_id").alias("parent_id"))


def keyword_count(comments: DataFrame, words: Iterable[str] = DEFAULT_WORDS) -> DataFrame:
    """(n): the number of distinct seed names."""
    seeds = comments.where(body_matches("body", list(words))).select("name").distinct()
    return seeds.agg(F.count(F.lit(1)).alias("n"))


def _levels(edges: DataFrame, seeds: DataFrame, max_depth: int) -> DataFrame:
    """(name, parent_id, first): every node within `max_depth` hops above a seed.

    first(v) is the fewest hops from any seed up to v. It is found by
    doubling instead of one hop per round: in round k every name holds
    its ancestor 2^k hops up (`jump`) and the fewest hops from a seed
    seen so far (`best`, counting paths shorter than 2^k). Each name
    then offers best + 2^k to its jump target, a `min` aggregate grouped
    by target (combined map-side, so a popular ancestor is no hot key),
    and its jump doubles. After ceil(log2(max_depth + 1)) rounds every
    path up to `max_depth` hops has been counted. Each round is
    checkpointed, so the plan stays one round deep.
    """
    rounds = max(1, int(max_depth).bit_length())
    known = edges.select(F.col("name").alias("parent_id"), F.lit(True).alias("_known"))
    state = (left_join_where_set(edges, known, "parent_id")
             .join(seeds.select("name", F.lit(0).alias("best")), "name", "left")
             .select("name", "parent_id",
                     F.when(F.col("_known"), F.col("parent_id")).alias("jump"), "best"))
    state = checkpoint(state)
    for k in range(rounds):
        step = 1 << k
        offers = (state.where(F.col("best").isNotNull() & F.col("jump").isNotNull())
                  .groupBy(F.col("jump").alias("name"))
                  .agg(F.min(F.col("best") + F.lit(step)).alias("offer")))
        nxt = state.join(offers, "name", "left")
        if k + 1 < rounds:
            further = state.select(F.col("name").alias("jump"), F.col("jump").alias("jump2"))
            nxt = left_join_where_set(nxt, further, "jump")
        else:
            nxt = nxt.withColumn("jump2", F.lit(None).cast("string"))
        state, moving = checkpoint_and_test(
            nxt.select("name", "parent_id", F.col("jump2").alias("jump"), F.least("best", "offer").alias("best")),
            F.col("jump").isNotNull())
        if not moving:
            break
    return (state.where(F.col("best") <= F.lit(max_depth))
            .select("name", "parent_id", F.col("best").cast("int").alias("first")))


def _resolve_stops(levels: DataFrame, max_depth: int) -> DataFrame:
    """(name, stop) for every reached node: the round its walkers stop, null if capped.

    A node at level f passes its walkers to its parent when the parent
    is at level f + 1; otherwise they stop in round f + 1. Nodes at
    level `max_depth` were still moving after the last round: capped.
    Pointer jumping doubles the distance followed in each round.
    """
    par = levels.select(F.col("name").alias("parent_id"), F.col("first").alias("p_first"))
    linked = left_join_where_set(levels, par, "parent_id")
    passes = F.col("p_first").isNotNull() & (F.col("p_first") == F.col("first") + 1)
    state = linked.select(
        "name",
        F.when(passes & (F.col("first") < max_depth), F.col("parent_id")).alias("ptr"),
        F.when(F.col("first") >= max_depth, F.lit(None).cast("int"))
        .otherwise((F.col("first") + 1).cast("int")).alias("stop"),
    )
    state, unfinished = checkpoint_and_test(state, F.col("ptr").isNotNull())
    while unfinished:
        moving = state.where(F.col("ptr").isNotNull())
        target = state.select(F.col("name").alias("ptr"), F.col("ptr").alias("t_ptr"),
                              F.col("stop").alias("t_stop"))
        stepped = moving.join(target, "ptr").select(
            "name", F.col("t_ptr").alias("ptr"), F.col("t_stop").alias("stop"))
        state, unfinished = checkpoint_and_test(state.where(F.col("ptr").isNull()).unionByName(stepped),
                                                F.col("ptr").isNotNull())
    return state.select("name", "stop")


def ancestor_walk(edges: DataFrame, seeds: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH,
                  stop_at_visited: bool = True) -> DataFrame:
    """(seed, depth, capped) for every seed.

    With `stop_at_visited` (the keyword depth job), a walk also stops at
    ground already covered by another walk in fewer hops; without it,
    depth is the true depth: hops until the chain leaves the table.
    """
    if max_depth < 1:
        raise ValueError("max_depth must be at least 1")
    if not stop_at_visited:
        return true_reply_depth(edges, seeds, max_depth)
    levels = _levels(edges, seeds, max_depth)
    stops = _resolve_stops(levels, max_depth)
    return (seeds.select(F.col("name").alias("seed"))
            .join(stops.withColumnRenamed("name", "seed"), "seed")
            .select("seed", F.col("stop").alias("depth"), F.col("stop").isNull().alias("capped")))


# --- The walk one hop per round -----------------------------------------------------------
# The same walk written as its per-round steps. It needs one round per
# hop instead of about log2(max_depth), so `ancestor_walk` uses doubling;
# this form states the rule directly and serves to cross-check it.


def parent_hop(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Move every walker (seed, name, parent_id) to its parent, if that is a name.

    Walkers meeting in one node stay separate rows.
    """
    return (frontier.where(F.col("parent_id").isNotNull())
            .select("seed", F.col("parent_id").alias("name"))
            .join(edges, "name")
            .select("seed", "name", "parent_id"))


def drop_visited(frontier: DataFrame, visited: DataFrame) -> DataFrame:
    """Walkers whose node no earlier round reached."""
    return frontier.join(visited, "name", "left_anti")


def extend_visited(visited: DataFrame, frontier: DataFrame) -> DataFrame:
    """The visited names plus those reached this round, once each."""
    return visited.unionByName(frontier.select("name")).distinct()


def walk_by_hops(edges: DataFrame, seeds: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH,
                 stop_at_visited: bool = True) -> DataFrame:
    """(seed, depth, capped), moving every walker one hop per round.

    A walker that cannot move in round d stops with distance d. Each
    round's walkers and visited set are checkpointed.
    """
    walkers = checkpoint(seeds.select(F.col("name").alias("seed"), "name", "parent_id"))
    visited = checkpoint(seeds.select("name").distinct())
    stops = []
    for d in range(1, max_depth + 1):
        moved = parent_hop(walkers, edges)
        if stop_at_visited:
            moved = drop_visited(moved, visited)
        moved = checkpoint(moved)
        stopped = walkers.select("seed").join(moved.select("seed"), "seed", "left_anti")
        stops.append(checkpoint(stopped.withColumn("depth", F.lit(d))))
        if moved.isEmpty():
            walkers = moved
            break
        if stop_at_visited:
            visited = checkpoint(extend_visited(visited, moved))
        walkers = moved
    result = seeds.select(F.col("name").alias("seed"))
    done = stops[0]
    for s in stops[1:]:
        done = done.unionByName(s)
    return (result.join(done, "seed", "left")
            .select("seed", F.col("depth").cast("int").alias("depth"),
                    F.col("depth").isNull().alias("capped")))


def depth_histogram(walks: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """(depth, n): seeds stopping in each round, zero-filled from 1 to the last round.

    The last round is `max_depth` if any walk is capped, else the largest
    distance; no rows when there are no seeds.
    """
    counts = (walks.where(F.col("depth").isNotNull())
              .groupBy("depth").agg(F.count(F.lit(1)).alias("n")))
    last = walks.agg(
        F.when(F.bool_or("capped"), F.lit(max_depth)).otherwise(F.max("depth")).alias("last"),
        F.count(F.lit(1)).alias("seeds"),
    )
    rounds = (last.where((F.col("seeds") > 0) & F.col("last").isNotNull())
              .select(F.explode(F.sequence(F.lit(1), F.col("last"))).alias("depth")))
    return (rounds.join(counts, "depth", "left")
            .select(F.col("depth").cast("int").alias("depth"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def walk_summary(walks: DataFrame, *keys: str) -> DataFrame:
    """matched, stopped, capped and mean_distance, overall or per group of `keys`."""
    aggs = [
        F.count(F.lit(1)).alias("matched"),
        F.count("depth").alias("stopped"),
        F.count(F.when(F.col("capped"), 1)).alias("capped"),
        F.avg("depth").alias("mean_distance"),
    ]
    return walks.groupBy(*keys).agg(*aggs) if keys else walks.agg(*aggs)


def mean_depth(histogram: DataFrame) -> DataFrame:
    """(avg_depth): the count-weighted mean of a depth histogram, null when empty."""
    return histogram.agg(safe_ratio(F.sum(F.col("depth") * F.col("n")), F.sum("n")).alias("avg_depth"))


def seed_scope(nodes: DataFrame) -> DataFrame:
    """The nodes of every thread a keyword walk can enter: usually far fewer than all.

    `nodes` has (name, parent_id, link_id, is_seed). A walk climbs parent
    links, which stay inside a thread, so the threads holding a seed are
    enough, except where corrupt rows link across threads (rows without a
    link_id count as one thread). Those are
    found exactly: while some node in scope has a parent that is a name
    outside it, that parent's thread joins the scope. Walks over the
    scope then equal walks over the whole table.
    """
    nodes = nodes.withColumn("link_id", F.coalesce("link_id", F.lit("")))
    threads = checkpoint(nodes.where(F.col("is_seed")).select("link_id").distinct())
    homes = nodes.select(F.col("name").alias("parent_id"), F.col("link_id").alias("p_link"))
    while True:
        scope = checkpoint(nodes.join(threads, "link_id", "left_semi"))
        outside = (scope.where(F.col("parent_id").isNotNull()).select("parent_id").distinct()
                   .join(scope.select(F.col("name").alias("parent_id")), "parent_id", "left_anti")
                   .join(homes, "parent_id")
                   .select(F.col("p_link").alias("link_id")).distinct()
                   .join(threads, "link_id", "left_anti"))
        if outside.isEmpty():
            return scope
        threads = checkpoint(threads.unionByName(outside))


def keyword_walks(comments: DataFrame, words: Iterable[str] = DEFAULT_WORDS,
                  max_depth: int = DEFAULT_MAX_DEPTH) -> tuple[DataFrame, DataFrame]:
    """The keyword depth walk over a comment table.

    Returns (scope, walks): the per-name node table of the threads the
    walks can reach (checkpointed) and (seed, depth, capped) per seed.
    Only the columns the walk needs are grouped over the whole table.
    """
    nodes = checkpoint(comment_nodes(comments.select("name", "parent_id", "link_id", "body"), words))
    scope = seed_scope(nodes)
    edges = scope.select("name", "parent_id")
    seeds = scope.where(F.col("is_seed")).select("name", "parent_id")
    return scope, ancestor_walk(edges, seeds, max_depth)


def keyword_distance_by(comments: DataFrame, walks: DataFrame, key: str) -> DataFrame:
    """Walk summary per seed community ('community') or per UTC year of the seed ('year').

    A seed's community is the smallest among its rows and its year that
    of its smallest created_utc; only the seeds' rows are grouped.
    """
    rows = keep_keys(comments.select("name", "community", "created_utc"),
                     walks.select(F.col("seed").alias("name")), "name")
    attrs = (rows.groupBy("name").agg(F.min("community").alias("community"),
                                      F.min("created_utc").alias("created_utc"))
             .select(F.col("name").alias("seed"), "community", utc_year("created_utc").alias("year")))
    return walk_summary(walks.join(attrs, "seed"), key)


def keyword_rate_by_month(comments: DataFrame, words: Iterable[str] = DEFAULT_WORDS) -> DataFrame:
    """(month, comments, matches, rate): share of each UTC month's comment names that are seeds.

    A name's month comes from the smallest created_utc among its rows;
    names without one form the null month.
    """
    nodes = comment_nodes(comments.select("name", "parent_id", "body", "created_utc"), words)
    month = F.when(F.col("created_utc").isNotNull(), utc_month("created_utc"))
    return (nodes.groupBy(month.alias("month"))
            .agg(F.count(F.lit(1)).alias("comments"),
                 F.count(F.when(F.col("is_seed"), 1)).alias("matches"))
            .withColumn("rate", safe_ratio("matches", "comments")))


def keyword_rate_by_community(comments: DataFrame, words: Iterable[str] = DEFAULT_WORDS) -> DataFrame:
    """(community, comments, matches, rate): share of each community's names that are seeds."""
    nodes = comment_nodes(comments.select("name", "parent_id", "body", "community", "created_utc"),
                          words)
    return (nodes.groupBy("community")
            .agg(F.count(F.lit(1)).alias("comments"),
                 F.count(F.when(F.col("is_seed"), 1)).alias("matches"))
            .withColumn("rate", safe_ratio("matches", "comments")))


# --- Whole-forest chain resolution -------------------------------------------------------


def resolve_chains(edges: DataFrame) -> DataFrame:
    """(name, root, hops, in_table) for every name, by pointer jumping.

    Following parents from a name, the chain ends at the first parent
    that is not a name (root = that parent) or at a name without a
    parent (root = that name, `in_table` true). `hops` counts links
    followed. Names whose chain never ends (it enters a reply cycle)
    get null root and hops.

    Every round doubles the distance each unresolved name has covered,
    so chains of length L take about log2(L) rounds. A round in which
    no name resolves proves the rest are on or lead into cycles.
    """
    names = edges.select(F.col("name").alias("parent_id"), F.lit(True).alias("p_known"))
    linked = edges.join(names, "parent_id", "left")
    state = checkpoint(linked.select(
        "name",
        F.when(F.col("p_known"), F.col("parent_id")).alias("ptr"),
        F.when(F.col("parent_id").isNull(), F.col("name"))
        .when(F.col("p_known").isNull(), F.col("parent_id")).alias("root"),
        F.when(F.col("parent_id").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("hops"),
        F.col("parent_id").isNull().alias("in_table"),
    ))
    unresolved = state.where(F.col("ptr").isNotNull()).count()
    while unresolved > 0:
        target = state.select(F.col("name").alias("ptr"), F.col("ptr").alias("t_ptr"),
                              F.col("root").alias("t_root"), F.col("hops").alias("t_hops"),
                              F.col("in_table").alias("t_in"))
        moving = state.where(F.col("ptr").isNotNull()).join(target, "ptr")
        stepped = moving.select(
            "name", F.col("t_ptr").alias("ptr"), F.col("t_root").alias("root"),
            (F.col("hops") + F.col("t_hops")).alias("hops"), F.col("t_in").alias("in_table"))
        new_state = checkpoint(state.where(F.col("ptr").isNull()).unionByName(stepped))
        left = new_state.where(F.col("ptr").isNotNull()).count()
        state = new_state
        if left == unresolved:
            break
        unresolved = left
    return state.select(
        "name",
        F.when(F.col("ptr").isNull(), F.col("root")).alias("root"),
        F.when(F.col("ptr").isNull(), F.col("hops")).cast("int").alias("hops"),
        F.when(F.col("ptr").isNull(), F.col("in_table")).alias("in_table"),
    )


def chain_depth() -> Column:
    """Over `resolve_chains` output: names on the chain up to the last one in the table.

    Null for chains that never end.
    """
    return (F.col("hops") + F.when(F.col("in_table"), 1).otherwise(0)).cast("int")


def comment_roots(edges: DataFrame) -> DataFrame:
    """(name, root, hops) for every comment name."""
    return resolve_chains(edges).select("name", "root", "hops")


def true_reply_depth(edges: DataFrame, seeds: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """(seed, depth, capped): hops up until the chain leaves the table, capped past `max_depth`."""
    resolved = resolve_chains(edges)
    depth = chain_depth()
    ok = depth.isNotNull() & (depth <= max_depth)
    return (seeds.select(F.col("name").alias("seed"))
            .join(resolved.withColumnRenamed("name", "seed"), "seed")
            .select("seed", F.when(ok, depth).alias("depth"), (~F.coalesce(ok, F.lit(False))).alias("capped")))


def thread_depths(comments: DataFrame) -> DataFrame:
    """(link_id, comments, max_depth, capped) per thread; capped are those whose chain never ends."""
    nodes = checkpoint(comments.groupBy("name").agg(F.min("parent_id").alias("parent_id"),
                                                    F.min("link_id").alias("link_id")))
    depths = resolve_chains(nodes.select("name", "parent_id")).select("name", chain_depth().alias("depth"))
    return (nodes.select("name", "link_id").join(depths, "name").groupBy("link_id")
            .agg(F.count(F.lit(1)).alias("comments"),
                 F.max("depth").alias("max_depth"),
                 F.count(F.when(F.col("depth").isNull(), 1)).alias("capped")))


def reply_counts(edges: DataFrame) -> DataFrame:
    """(parent_id, replies): distinct comment names per parent."""
    return (edges.where(F.col("parent_id").isNotNull())
            .groupBy("parent_id").agg(F.count(F.lit(1)).alias("replies")))


def orphan_comments(edges: DataFrame, submission_names: DataFrame) -> DataFrame:
    """(name, parent_id, reason) for comments whose parent is absent or null."""
    comment_names = edges.select(F.col("name").alias("parent_id"), F.lit(True).alias("c_hit"))
    sub_names = submission_names.select(F.col("name").alias("parent_id")).distinct() \
        .withColumn("s_hit", F.lit(True))
    p = F.col("parent_id")
    t1 = edges.where(p.startswith("t1_")).join(comment_names, "parent_id", "left_anti") \
        .withColumn("reason", F.lit("missing_comment"))
    t3 = edges.where(p.startswith("t3_")).join(sub_names, "parent_id", "left_anti") \
        .withColumn("reason", F.lit("missing_submission"))
    other = edges.where(p.isNull() | ~(p.startswith("t1_") | p.startswith("t3_"))).withColumn(
        "reason", F.when(p.isNull(), F.lit("no_parent")).otherwise(F.lit("bad_prefix")))
    cols = ["name", "parent_id", "reason"]
    return t1.select(cols).unionByName(t3.select(cols)).unionByName(other.select(cols))


def reply_cycles(edges: DataFrame) -> DataFrame:
    """(name, cycle_size) for every name that lies on a reply cycle.

    Names whose chain never ends are found by `resolve_chains`; on that
    small remainder, pointer doubling runs until the set of pointer
    targets stops shrinking, which leaves exactly the cycle members.
    Doubling again with a running minimum labels each cycle by its
    smallest name, and cycle_size counts names per label.
    """
    resolved = resolve_chains(edges)
    stuck = checkpoint(edges.join(resolved.where(F.col("root").isNull()).select("name"), "name"))
    if stuck.isEmpty():
        return stuck.select("name", F.lit(None).cast("int").alias("cycle_size")).limit(0)
    # The stuck names are closed under "parent of", so the targets of
    # doubled pointers form a shrinking chain of sets. Once a round no
    # longer shrinks it, the pointers map that set onto itself, which only
    # cycle members allow: the targets are then exactly the cycle members.
    state = stuck.select("name", F.col("parent_id").alias("ptr"))
    targets = state.select("ptr").distinct().count()
    while True:
        t = state.select(F.col("name").alias("ptr"), F.col("ptr").alias("t_ptr"))
        state = checkpoint(state.join(t, "ptr").select("name", F.col("t_ptr").alias("ptr")))
        now = state.select("ptr").distinct().count()
        if now == targets:
            break
        targets = now
    members = checkpoint(state.select(F.col("ptr").alias("name")).distinct()
                         .join(stuck, "name").select("name", F.col("parent_id").alias("ptr")))
    m = members.count()
    lab = members.select("name", "ptr", F.col("name").alias("label"))
    span = 1
    while span < m:
        t = lab.select(F.col("name").alias("ptr"), F.col("ptr").alias("t_ptr"),
                       F.col("label").alias("t_label"))
        lab = checkpoint(lab.join(t, "ptr").select(
            "name", F.col("t_ptr").alias("ptr"), F.least("label", "t_label").alias("label")))
        span *= 2
    sizes = lab.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("cycle_size"))
    return lab.join(sizes, "label").select("name", "cycle_size")
