"""Document scoring with a hierarchical Pitman-Yor bigram model (Teh, 2006) trained on the corpus itself.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the tokens that follow
it. Each table contributes one customer to the shared root restaurant, whose base distribution is uniform over the
vocabulary plus one unknown word.

Nothing is pruned, and both the vocabulary and the model stay distributed. Words and bigrams are hash-partitioned,
which avoids skew even for the most frequent context. A Gibbs sweep takes two shuffles: bigram shards resample their
table counts and send the aggregates to word shards, which resample the root and reply with updated weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from skyledger.llm.arrays import (
    tokenize_lowercase,
    splitmix64,
    lengths_to_offsets,
    split_by_weight,
    sum_by,
)
from skyledger.llm.columns import compute_shard_count, whole_text
from skyledger.llm.parcels import (
    Inbox,
    Message,
    MessageBatch,
    scatter,
    map_blocks,
    gather,
    filter_by_kind,
    pack_arrays,
    relay,
    swap_sender_recipient,
    checkpoint_messages,
    unpack,
)
from skyledger.llm.seating import PitmanYorParams

_SCORES = "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, unigram_score double, score double"
_END_TOKEN = np.zeros(1, np.uint64)
_ADDITIVE_SMOOTHING = 0.1
_TOKENS_PER_SLICE = 1 << 18


class _ModelConfig(NamedTuple):
    shards: int
    contexts: PitmanYorParams
    root: PitmanYorParams
    seed: int

    def random(self, *stream_key: int) -> np.random.Generator:
        """Return a generator seeded by ``seed`` and ``stream_key``, so that task retries are deterministic."""
        return np.random.default_rng([self.seed, *stream_key])

    def relay(
        self, handler: Callable[[int, Inbox], Iterator[Message]], *messages: DataFrame
    ) -> DataFrame:
        """Deliver ``messages`` to ``handler`` in one shuffle, using this corpus's shard count."""
        return relay(handler, *messages, shards=self.shards)


class _RootTotals(NamedTuple):
    """Aggregate statistics of the root restaurant after one Gibbs sweep."""

    tokens: int = 0
    dishes: int = 0
    customers: int = 0
    tables: int = 0
    mass: float = 0.0

    @property
    def uniform(self) -> float:
        return 1 / (self.dishes + 1)


# A word ID packs the shard into the high 32 bits and the rank within it (most frequent first) into the low 32 bits.
def _word_ids(shards: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    return shards << 32 | ranks


def _send_words(
    address: int, block: pa.Table, setup: _ModelConfig
) -> Iterator[Message]:
    """Send each distinct word's training count to its shard, and save the block's token layout."""
    hashes, codes, lengths = tokenize_lowercase(block["text"])
    codes = np.insert(codes, np.cumsum(lengths), len(hashes))
    hashes = np.append(hashes, _END_TOKEN)
    train_mask = block["trained"].to_numpy()
    counts = np.bincount(
        codes[np.repeat(train_mask, lengths + 1)], minlength=len(hashes)
    )
    shard_ids = (hashes % np.uint64(setup.shards)).astype(np.int64)
    by_freq = np.argsort(-counts, kind="stable")
    send_order = by_freq[np.argsort(shard_ids[by_freq], kind="stable")]
    yield from scatter(
        "words", address, shard_ids[send_order], hashes[send_order], counts[send_order]
    )

    doc_ids = (
        block["doc_id"].fill_null(0).to_numpy(),
        block["doc_id"].is_null().to_numpy(),
    )
    yield Message(
        "documents", address, address, pack_arrays(*doc_ids, train_mask, lengths + 1)
    )
    yield Message(
        "layout",
        address,
        address,
        pack_arrays(np.argsort(by_freq).astype(np.int32)[codes], shard_ids[by_freq]),
    )


def _assign_word_ranks(shard: int, inbox: Inbox) -> Iterator[Message]:
    requests = MessageBatch(inbox["words"])
    unique_hashes, word_idx = np.unique(requests.arrays[0], return_inverse=True)
    counts = sum_by(word_idx, requests.arrays[1], len(unique_hashes))
    by_freq = np.argsort(-counts, kind="stable")
    yield Message("counts", shard, shard, pack_arrays(counts[by_freq]))
    yield from requests.answer(
        "ranks", shard, np.argsort(by_freq).astype(np.int32)[word_idx]
    )


def _extract_block_bigrams(inbox: Inbox, shards: int) -> tuple[np.ndarray, ...]:
    """Extract a block's distinct bigrams, ordered by destination shard.

    Returns the block's word IDs; each bigram's shard, context index and word index; and each token's bigram index.
    One text's end token is the context of the next text's first word, so it also serves as the start token.
    """
    codes, shard_ids = inbox["layout"][0].arrays()
    ranks = MessageBatch(inbox["ranks"])
    ids = _word_ids(ranks.senders, ranks.arrays[0])
    tokens = np.argsort(np.argsort(shard_ids, kind="stable"))[codes]
    bigrams, bigram_idx = np.unique(
        np.roll(tokens, 1) << 32 | tokens, return_inverse=True
    )
    context = (bigrams >> 32).astype(np.int32)
    word = bigrams.astype(np.int32)
    dest = (
        (splitmix64(ids, 1)[context] + splitmix64(ids, 2)[word]) % np.uint64(shards)
    ).astype(np.min_scalar_type(shards))
    send_order = np.argsort(dest, kind="stable")
    inverse_order = np.empty(len(send_order), np.int32)
    inverse_order[send_order] = np.arange(len(send_order))
    return (
        ids,
        dest[send_order],
        context[send_order],
        word[send_order],
        inverse_order[bigram_idx],
    )


def _send_bigrams(address: int, inbox: Inbox, setup: _ModelConfig) -> Iterator[Message]:
    ids, dest, context, word, bigram_idx = _extract_block_bigrams(inbox, setup.shards)
    _, _, train_mask, lengths = inbox["documents"][0].arrays()
    counts = np.bincount(
        bigram_idx[np.repeat(train_mask, lengths)], minlength=len(dest)
    )
    yield from scatter("pairs", address, dest, ids[context], ids[word], counts)


def _send_seating_counts(
    shard: int, dishes: list[np.ndarray], tables: np.ndarray
) -> Iterator[Message]:
    """Send word shards the number of customers who joined an existing table, summed by context and by word."""
    ids, context, word, customers = dishes
    table_joins = [
        sum_by(group_idx, customers - tables, len(ids)) for group_idx in (context, word)
    ]
    return scatter("tallies", shard, ids >> 32, ids.astype(np.int32), *table_joins)


def _count_bigrams(shard: int, inbox: Inbox, setup: _ModelConfig) -> Iterator[Message]:
    """Aggregate bigram counts. Only bigrams seen at least twice need sampling, so only those are stored as dishes."""
    requests = MessageBatch(inbox["pairs"])
    contexts, words, counts = requests.arrays
    unique_hashes, bigram_idx = np.unique(
        splitmix64(contexts, 3) + splitmix64(words, 4), return_inverse=True
    )
    customers = sum_by(bigram_idx, counts, len(unique_hashes))
    source_idx = np.empty(len(unique_hashes), np.int32)
    source_idx[bigram_idx] = np.arange(len(bigram_idx))
    is_repeated = customers > 1
    ids, word_idx = np.unique(
        [contexts[source_idx[is_repeated]], words[source_idx[is_repeated]]],
        return_inverse=True,
    )
    by_freq = np.lexsort((word_idx[1], word_idx[0], -customers[is_repeated]))
    dishes = [
        ids,
        *word_idx[:, by_freq].astype(np.int32),
        customers[is_repeated][by_freq],
    ]
    yield Message("dishes", shard, shard, pack_arrays(*dishes))
    yield from _send_seating_counts(
        shard, dishes, np.rint(dishes[3] ** setup.contexts.discount).astype(np.int64)
    )

    # A bigram's lookup index is 0 if unseen in training, 1 if seen once, and otherwise 2 plus its dish index.
    lookup_idx = np.minimum(customers, 1).astype(np.int32)
    lookup_idx[is_repeated] = 2 + np.argsort(by_freq)
    yield from requests.answer("places", shard, lookup_idx[bigram_idx])


def _resample_root(
    shard: int,
    inbox: Inbox,
    setup: _ModelConfig,
    sweep: int,
    before: _RootTotals | None,
) -> Iterator[Message]:
    (counts,), seating_counts = inbox["counts"][0].arrays(), MessageBatch(
        inbox["tallies"], *[np.int64] * 3
    )
    ranks = seating_counts.arrays[0]
    context_tables, customers = (
        counts - sum_by(ranks, joins, len(counts))
        for joins in seating_counts.arrays[1:]
    )
    rng = setup.random(sweep, 0, shard)
    if before is None:
        tables = np.minimum(customers, 1)
    else:
        weight = (
            setup.root.draw_rates(before.tables, setup.random(sweep, 1))
            * before.uniform
        )
        tables = setup.root.draw_tables(customers, np.full(len(counts), weight), rng)
    yield Message(
        f"seating {sweep}", shard, shard, pack_arrays(context_tables, customers, tables)
    )

    # Once normalised across all shards, these masses are a sample of the root distribution.
    masses = rng.gamma(customers - setup.root.discount * tables)
    rates = setup.contexts.draw_rates(context_tables, rng)
    yield from seating_counts.answer(
        "weights",
        shard,
        rates[ranks].astype(np.float32),
        masses[ranks].astype(np.float32),
    )
    totals = np.array(
        [counts.sum(), np.count_nonzero(counts), customers.sum(), tables.sum()]
    )
    yield Message("totals", shard, shard, pack_arrays(totals, np.array([masses.sum()])))


def _resample_contexts(
    shard: int, inbox: Inbox, setup: _ModelConfig, sweep: int, before: _RootTotals
) -> Iterator[Message]:
    _, context, word, customers = dishes = inbox["dishes"][0].arrays()
    rates, masses = (
        array.astype(float)
        for array in MessageBatch(inbox["weights"], float, float).arrays
    )
    base_mass = setup.random(sweep, 2).gamma(setup.root.spare(before.tables))
    root_probs = (masses + base_mass * before.uniform) / (before.mass + base_mass)
    tables = setup.contexts.draw_tables(
        customers, rates[context] * root_probs[word], setup.random(sweep, 3, shard)
    )
    yield Message("tables", sweep, shard, pack_arrays(tables))
    yield from _send_seating_counts(shard, dishes, tables)


def _collect_root_totals(state: DataFrame) -> _RootTotals:
    def unpack_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, masses = zip(*map(unpack, batch["content"].tolist()))
            yield pa.record_batch(
                [*np.transpose(totals), np.concatenate(masses)],
                names=_RootTotals._fields,
            )

    schema = (
        "tokens bigint, dishes bigint, customers bigint, tables bigint, mass double"
    )
    # Cast to decimal so that the sum does not depend on aggregation order.
    shard_totals = (
        filter_by_kind(state, "totals")
        .mapInArrow(unpack_totals, schema)
        .withColumn("mass", col("mass").cast("decimal(28,6)"))
    )
    *totals, mass = shard_totals.groupBy().sum().first()
    return _RootTotals(*(total or 0 for total in totals), float(mass or 0))


def _sample_seatings(
    words: DataFrame,
    bigrams: DataFrame,
    setup: _ModelConfig,
    burn_in: int,
    samples: int,
) -> tuple[dict[int, _RootTotals], list[DataFrame]]:
    """Run the Gibbs sampler and return the root totals for each sweep after burn-in, plus the model's messages."""
    counts = filter_by_kind(words, "counts")
    dishes = filter_by_kind(bigrams, "dishes")
    init_root = partial(_resample_root, setup=setup, sweep=0, before=None)
    state = checkpoint_messages(
        setup.relay(init_root, counts, filter_by_kind(bigrams, "tallies"))
    )
    totals = _collect_root_totals(state)
    roots = {}
    model = [counts, dishes]
    for sweep in range(1, 1 + burn_in + samples):
        kwargs = {"setup": setup, "sweep": sweep, "before": totals}
        context_state = checkpoint_messages(
            setup.relay(
                partial(_resample_contexts, **kwargs),
                dishes,
                filter_by_kind(state, "weights"),
            )
        )
        state = checkpoint_messages(
            setup.relay(
                partial(_resample_root, **kwargs),
                counts,
                filter_by_kind(context_state, "tallies"),
            )
        )
        totals = _collect_root_totals(state)
        if sweep > burn_in:
            roots[sweep] = totals
            model += [
                filter_by_kind(state, f"seating {sweep}"),
                filter_by_kind(context_state, "tables"),
            ]
    return roots, model


def _send_model_to_blocks(
    shard: int, inbox: Inbox, kept: list[int]
) -> Iterator[Message]:
    """Send each block the counts and sampled seatings for only the words and bigrams it contains."""
    if inbox["ranks"]:
        requests, (counts,) = MessageBatch(inbox["ranks"]), inbox["counts"][0].arrays()
        seatings = [
            array for sweep in kept for array in inbox[f"seating {sweep}"][0].arrays()
        ]
        yield from requests.answer(
            "word figures",
            shard,
            *(array[requests.arrays[0]] for array in (counts, *seatings)),
        )
    if inbox["places"]:
        requests, customers = MessageBatch(inbox["places"]), np.append(
            [0, 1], inbox["dishes"][0].arrays()[3]
        )
        table_sums = np.append(
            [0, len(kept)], sum(message.arrays()[0] for message in inbox["tables"])
        )
        table_joins = len(kept) * customers - table_sums
        yield from requests.answer(
            "pair figures",
            shard,
            customers[requests.arrays[0]],
            table_joins[requests.arrays[0]],
        )


def _score_block(
    address: int, inbox: Inbox, setup: _ModelConfig, roots: list[_RootTotals]
) -> Iterator[pa.RecordBatch]:
    _, _, contexts, words, bigram_idx = _extract_block_bigrams(inbox, setup.shards)
    counts, *seatings = MessageBatch(inbox["word figures"]).arrays
    customers, table_joins = MessageBatch(inbox["pair figures"]).arrays
    root_probs_by_sample = [
        setup.root.predict(
            root_customers, tables, root.customers, root.tables, root.uniform
        )
        for root, root_customers, tables in zip(roots, seatings[1::3], seatings[2::3])
    ]
    unigram_log_probs = np.log10(
        (counts + _ADDITIVE_SMOOTHING)
        / (roots[0].tokens + _ADDITIVE_SMOOTHING * (roots[0].dishes + 1))
    )

    doc_ids, null_mask, train_mask, lengths = inbox["documents"][0].arrays()
    offsets = lengths_to_offsets(lengths)
    for span in split_by_weight(lengths, _TOKENS_PER_SLICE):
        bigram = bigram_idx[offsets[span.start] : offsets[span.stop]]
        starts = offsets[span] - offsets[span.start]
        context, word, bigram_counts = (
            contexts[bigram],
            words[bigram],
            customers[bigram],
        )
        # The prediction is linear in the bigram's table count, so the mean count can be used for every sample.
        tables = bigram_counts - table_joins[bigram] / len(roots)
        prob_sums = sum(
            setup.contexts.predict(
                bigram_counts,
                tables,
                counts[context],
                context_tables[context],
                root_probs[word],
            )
            for context_tables, root_probs in zip(seatings[::3], root_probs_by_sample)
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids[span], mask=null_mask[span]),
                "trained": train_mask[span],
                "n_tokens": lengths[span],
                "n_known": np.add.reduceat(counts[word] > 0, starts, dtype=np.int64),
                "unigram_score": np.add.reduceat(unigram_log_probs[word], starts),
                "score": np.add.reduceat(np.log10(prob_sums / len(roots)), starts),
            }
        )


def score_documents(
    docs: DataFrame,
    train: Column,
    *,
    contexts: PitmanYorParams = PitmanYorParams(discount=0.85, strength=5.0),
    root: PitmanYorParams = PitmanYorParams(discount=0.6, strength=10.0),
    burn_in: int = 2,
    samples: int = 3,
    seed: int = 0,
    block_bytes: int = 12 << 20,
) -> DataFrame:
    """Fit the model on rows where ``train`` is true, then score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended, so a null or empty text
    has one token. Duplicate rows are counted separately. The output columns are:

    - ``doc_id``, ``trained`` (whether used for training), ``n_tokens`` and ``n_known`` (tokens seen in training).
    - ``train_tokens``: the total number of training tokens. If 0, every token is unknown with probability 1.
    - ``score``: the log10 probability of the text. Token probabilities are averaged over ``samples`` Gibbs
      sweeps, after discarding ``burn_in`` sweeps. ``perplexity`` is the corresponding per-token perplexity.
    - ``unigram_score``: the log10 probability under a baseline unigram model with additive smoothing of 0.1.

    Results depend on ``seed`` and ``block_bytes`` (the amount of text per task), but not on input partitioning.
    """
    if samples < 1 or not all(
        0 < params.discount < 1 and params.strength > 0 for params in (contexts, root)
    ):
        raise ValueError(
            "a sample is needed, discounts lie between 0 and 1, and strengths are positive"
        )
    is_train = train.eqNullSafe(True).alias("trained")
    docs = docs.select(
        col("doc_id").cast("bigint"), whole_text().alias("text"), is_train
    )
    setup = _ModelConfig(compute_shard_count(docs, block_bytes), contexts, root, seed)

    blocks = checkpoint_messages(
        map_blocks(docs, block_bytes, partial(_send_words, setup=setup))
    )
    words = checkpoint_messages(
        setup.relay(_assign_word_ranks, filter_by_kind(blocks, "words"))
    )
    token_messages = filter_by_kind(blocks, "documents", "layout"), filter_by_kind(
        words, "ranks"
    )
    partial_counts = setup.relay(partial(_send_bigrams, setup=setup), *token_messages)
    bigrams = checkpoint_messages(
        setup.relay(partial(_count_bigrams, setup=setup), partial_counts)
    )
    roots, model = _sample_seatings(words, bigrams, setup, burn_in, samples)

    requests = swap_sender_recipient(
        filter_by_kind(words, "ranks")
    ), swap_sender_recipient(filter_by_kind(bigrams, "places"))
    model_stats = checkpoint_messages(
        setup.relay(partial(_send_model_to_blocks, kept=list(roots)), *requests, *model)
    )
    score_block = partial(_score_block, setup=setup, roots=list(roots.values()))
    train_tokens = lit(roots[burn_in + samples].tokens).cast("bigint")
    return gather(
        score_block, _SCORES, model_stats, *token_messages, shards=setup.shards
    ).withColumns(
        {"train_tokens": train_tokens, "perplexity": expr("pow(10, -score / n_tokens)")}
    )
