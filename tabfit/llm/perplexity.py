"""Score texts with a language model that mixes the predictions of several contexts.

A text is read as its words, with A-Z in lower case, and an end. Each frequent word has a code of bits, shorter for
more frequent words, and the model guesses these bits one by one. Three predictors count what followed their context:
no context, the last letter of the word before, and that word itself. Logistic mixing combines them: the guesses are
summed on the logit scale, with weights that depend on how much the two longer contexts have seen. The weights are
refined over one in ``FOLDS`` training texts, which are left out of these counts: so they learn how far counts can be
trusted on new texts.

This guess is what a word gets where it never followed the word before. The counts of all pairs of neighbours stand above
it, by absolute discounting: each distinct pair yields ``DISCOUNT`` of its count to the guess. While a text is read, the
result also moves towards the words that this text has used so far.

A rare word is guessed as one of the rare words by its count, or spelled by a second model of the same kind, whose
symbols are letters and whose contexts are the last none to three letters of the word.

What grows with the corpus stays in Spark tables: the counts of all words, to which rare words are joined, and the
counts of all pairs, to which rare pairs are joined. Tasks get words and bits that make up at least ``FREQUENT`` of the
training text, so at most 1 / ``FREQUENT`` words, pairs likewise by ``FREQUENT_PAIR``, and a table of a fixed number of slots.

Defined results: a null or empty text is just its end and has no bits per byte. Repeated rows get equal scores.
Without training text, counts are zero and all bits are equally likely. An empty table stays empty. A text is held
by its task as a whole, in about a hundred bytes for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat
from math import log, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tabfit.llm.language import held_out
from tabfit.llm.storage import stored
from tabfit.llm.texts import byte_words, count_words, documents

#: Share of the training text from which a word, or a bit in its context, is known to all tasks, and that for pairs of words.
FREQUENT, FREQUENT_PAIR = 1e-6, 2e-7
#: Slots for counted bits, as a power of 2.
SLOT_BITS = 23
#: Letters of text that a task reads at a time, and symbols that it counts before it passes them on.
READ, COUNTED = 1 << 18, 1 << 21
#: Room for a symbol's number beside its context, in bits.
SYMBOL_BITS = 20
#: What the count of each distinct pair yields to words that never followed its first word.
DISCOUNT = 0.75
#: A joined pair's weight goes with its key in one number: its bits, its steps to a unit of the log scale, and its limit.
WEIGHT_BITS, WEIGHT_STEPS, WEIGHT_LIMIT = 19, 256, 600
#: How many words of a text weigh as much as what the model knew before, to choose from.
STRENGTHS = 4.0 ** np.arange(2, 10)
#: One in so many training texts teaches the weights; the others are counted.
FOLDS = 8
END, RARE = b"\n", b""
#: Closes a spelled word; no byte of UTF-8 has this value.
CLOSE = b"\xff"
ODD, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def text_tokens(text: str | None) -> list[bytes]:
    """Words of a text, A-Z in lower case, and its end."""
    return [*map(bytes.lower, byte_words(text)), END]


class Words:
    """Frequent words, the end of a text and one symbol for all rare words, with their codes."""

    def __init__(self, counts: dict[bytes, int]):
        total = sum(max(1, n) for n in counts.values())
        lengths = {word: max(1, int(np.ceil(log2(total / max(1, n))))) for word, n in counts.items()}
        names = sorted(counts, key=lambda word: (lengths[word], word))
        self.ids = {word: i for i, word in enumerate(names)}
        self.length = np.array([lengths[word] for word in names], np.uint8)
        # Each code begins where the one before it ends, so none is the start of another.
        room = np.uint64(1) << (np.uint64(40) - self.length)
        self.bits = np.cumsum(room) - room
        self.last = np.array([word[-1] if word else 0 for word in names], np.int64)

    def read(self, found: list[list[bytes]]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Symbols of some texts, given as tokens, their contexts, and the number of symbols in each text."""
        sizes = np.array([len(tokens) for tokens in found])
        symbols = np.fromiter(map(self.ids.get, chain.from_iterable(found), repeat(self.ids[RARE])), np.int64, sizes.sum())
        before = np.roll(symbols, 1)  # the end of the text before, which opens this one
        before[0] = self.ids[END]
        return symbols, [np.zeros_like(symbols), 1 << 40 | self.last[before], 2 << 40 | before], sizes

    def split(self, text: str | None) -> list[bytes]:
        return text_tokens(text)


class Letters:
    """The bytes of a word and its close, each with its own eight bits."""

    length = np.full(256, 8, np.uint8)
    bits = np.arange(256, dtype=np.uint64) << np.uint64(32)

    def read(self, found: list[bytes]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        sizes = np.array([len(word) for word in found])
        symbols = np.frombuffer(b"".join(found), np.uint8).astype(np.int64)
        place = np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        contexts, recent = [np.zeros_like(symbols)], np.zeros_like(symbols)
        for back in (1, 2, 3):
            recent = recent.copy()
            recent[back:] |= np.where(place[back:] >= back, symbols[:-back], 0) << 8 * (back - 1)
            contexts.append(back << 40 | recent)
        return symbols, contexts, sizes

    def split(self, text: str | None) -> bytes:
        return (text or "").encode("utf-8", "replace") + CLOSE


def pieces(texts: Iterator[str | None], alphabet: Words | Letters) -> Iterator[list]:
    """The texts, split into symbols, in lists of about ``READ`` letters."""
    part, held = [], 0
    for text in texts:
        part.append(alphabet.split(text))
        held += len(text or "") + 1
        if held >= READ:
            yield part
            part, held = [], 0
    if part:
        yield part


def add_up(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their numbers."""
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(n, starts) if len(starts) else n


def count_contexts(texts: DataFrame, alphabet) -> DataFrame:
    """How often each symbol followed each context: ``key``, both in one number, and ``n``, to be summed."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def counted() -> Iterator[pd.DataFrame]:
            for keys in zip(*held):
                keys, n = np.unique(np.concatenate(keys), return_counts=True)
                yield pd.DataFrame({"key": keys, "n": n})

        held, size = [], 0
        for part in pieces(chain.from_iterable(batch["text"] for batch in batches), alphabet.value):
            symbols, contexts, _ = alphabet.value.read(part)
            held.append([context << SYMBOL_BITS | symbols for context in contexts])
            size += len(symbols)
            if size >= COUNTED:
                yield from counted()
                held, size = [], 0
        yield from counted()

    return texts.select("text").mapInPandas(count, "key long, n long")


def frequent_bits(keys: np.ndarray, n: np.ndarray, alphabet: Words | Letters, least: float) -> Iterator[pd.DataFrame]:
    """Slots, zeros and ones of all bits that were met ``least`` times in their context. Keys are distinct."""
    context, symbol = keys >> SYMBOL_BITS, keys & (1 << SYMBOL_BITS) - 1
    order = np.lexsort((alphabet.bits[symbol], context))
    context, symbol, n = context[order], symbol[order], n[order]
    for depth in range(int(alphabet.length.max())):
        longer = alphabet.length[symbol] > depth
        context, symbol, n = context[longer], symbol[longer], n[longer]
        if not len(n):
            return
        node, bit = nodes(alphabet.bits[symbol], depth)
        new = np.ones(len(n), bool)
        new[1:] = (context[1:] != context[:-1]) | (node[1:] != node[:-1])
        starts = np.flatnonzero(new)
        total, ones = np.add.reduceat(n, starts), np.add.reduceat(n * bit, starts)
        keep = total >= least
        slot = slots(context[starts].astype(np.uint64) * ODD, node[starts] * MIX)
        yield pd.DataFrame({"slot": slot[keep], "zeros": (total - ones)[keep], "ones": ones[keep]})
        kept = np.repeat(keep, np.diff(starts, append=len(n)))
        context, symbol, n = context[kept], symbol[kept], n[kept]


def nodes(bits: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``depth`` bits of each code, with a 1 before them, and the bit that follows."""
    first = bits >> np.uint64(39 - depth)
    return first >> np.uint64(1) | np.uint64(1 << depth), (first & np.uint64(1)).astype(np.int64)


def slots(context: np.ndarray, node: np.ndarray) -> np.ndarray:
    return ((context + node) * ODD >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def small(counts: np.ndarray) -> np.ndarray:
    """Counts in one byte: exact below 32, within 5 % above."""
    return np.where(counts < 32, counts, np.minimum(255, 32 + 8 * np.log2(np.maximum(counts, 32) / 32))).astype(np.uint8)


def readings() -> tuple[np.ndarray, np.ndarray]:
    """Logit and level of every slot value, zeros in its low byte.

    The level is 0 for an unseen context and 7 for one seen a thousand times or more.
    """
    code = np.arange(256)
    count = np.where(code < 32, code, 32 * 2 ** ((code - 31.5) / 8))
    ones, zeros = np.repeat(count, 256), np.tile(count, 256)
    levels = np.minimum(7, np.ceil(np.log2(1 + zeros + ones) * 0.7))
    return np.log((ones + 0.1) / (zeros + 0.1)).astype(np.float32), levels.astype(np.uint8)


LOGITS, LEVELS = readings()
#: For a bit: what turns the logit of a one into that of the other bit.
SIGNS = np.array([1, -1], np.float32)


class Model:
    """The mixed predictors of an alphabet: slots of counts, and mixing weights by gate."""

    def __init__(self, alphabet: Words | Letters, table: np.ndarray, contexts: int):
        self.alphabet, self.table, self.strength = alphabet, table, STRENGTHS[-1]
        self.weights = np.full((contexts, 64), 1 / contexts, np.float32)

    def guess(self, symbols: np.ndarray, contexts: list[np.ndarray], step: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each symbol, and how many bits met each gate.

        With a step, weights move towards better guesses.
        """
        length = self.alphabet.length[symbols]
        order = np.argsort(255 - length, kind="stable")  # so that codes which go on stand first
        bits = self.alphabet.bits[symbols[order]]
        contexts = [c[order].astype(np.uint64) * ODD for c in contexts]
        total, used = np.zeros(len(symbols), np.float32), np.zeros(64)
        for depth in range(int(length.max(initial=0))):
            live = int(np.count_nonzero(length > depth))
            node, bit = nodes(bits[:live], depth)
            node *= MIX
            seen = [self.table.take(slots(c[:live], node), mode="clip").astype(np.intp) for c in contexts]
            inputs = [LOGITS.take(s, mode="clip") for s in seen]
            gate = (LEVELS.take(seen[-2], mode="clip") * 8 + LEVELS.take(seen[-1], mode="clip")).astype(np.intp)
            mixed = sum(x * w.take(gate, mode="clip") for x, w in zip(inputs, self.weights))
            np.clip(mixed, -60, 60, out=mixed)
            total[:live] -= np.log1p(np.exp(mixed * SIGNS.take(bit)))
            if step is not None:
                used += np.bincount(gate, minlength=64)
                self.refine(inputs, gate, mixed, bit, step)
        result = np.empty_like(total)
        result[order] = total
        return result.astype(np.float64), used

    def refine(self, inputs: list[np.ndarray], gate: np.ndarray, mixed: np.ndarray, bit: np.ndarray, step: int) -> None:
        share = np.bincount(gate, sum(x * x for x in inputs), 64) + 10
        error = bit.astype(np.float32) - 1 / (1 + np.exp(-mixed))
        for x, w in zip(inputs, self.weights):
            w += 0.5 / (1 + step) ** 0.5 * np.bincount(gate, error * x, 64) / share


def used_before(symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each symbol: how often its text had it before, and how many symbols its text had before."""
    at = np.arange(len(symbols))
    key = np.repeat(np.arange(len(sizes)), sizes) << SYMBOL_BITS | symbols
    order = np.argsort(key, kind="stable")
    new = np.flatnonzero(np.diff(key[order], prepend=-1))
    times = np.empty(len(symbols))
    times[order] = at - np.repeat(new, np.diff(new, append=len(symbols)))
    return times, at - np.repeat(np.cumsum(sizes) - sizes, sizes)


def adapted(guess: np.ndarray, times: np.ndarray, place: np.ndarray, strength: float) -> np.ndarray:
    """Log probabilities that lean on the text so far, more so the longer it is."""
    return guess + np.log((strength + times * np.exp(np.minimum(-guess, 600))) / (strength + place))


def teaches_weights(text: Column) -> Column:
    """Whether a training text is left out of the counts after contexts. Equal texts go together."""
    return F.pmod(F.xxhash64(text), F.lit(FOLDS)) == 0


class Followers:
    """How often each symbol was followed, by how many distinct ones, and the counts of frequent pairs.

    ``pairs`` has ``key``, the symbol before and the symbol in one number, and ``n``.
    """

    def __init__(self, pairs: DataFrame, symbols: int, least: float):
        sums = pairs.groupBy(F.shiftright("key", SYMBOL_BITS).alias("before")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toArrow()
        self.total, self.kinds = np.zeros(symbols), np.zeros(symbols)
        before = sums["before"].to_numpy()
        self.total[before], self.kinds[before] = sums["n"].to_numpy(), sums["kinds"].to_numpy()
        frequent = pairs.where(F.col("n") >= least).select("key", "n").toArrow().sort_by("key")
        self.keys, self.n = np.append(frequent["key"].to_numpy(), np.iinfo(np.int64).max), np.append(frequent["n"].to_numpy(), 0)

    def discounted(self, guess: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log probabilities of pairs, and how often the first symbol was followed, or 0 where the pair's count is known here."""
        before = keys >> SYMBOL_BITS
        total, kinds = self.total[before], self.kinds[before]
        at = np.searchsorted(self.keys, keys)
        n = np.where(self.keys[at] == keys, self.n[at], 0)
        share = np.maximum(total, 1)
        guess = guess + np.log(np.where(total > 0, DISCOUNT * kinds / share, 1))
        met = n > 0
        guess[met] = np.logaddexp(guess[met], np.log((n[met] - DISCOUNT) / share[met]))
        return guess, np.where(met, 0, total)


def sum_contexts(texts: DataFrame, alphabet, total: int) -> DataFrame:
    """Frequent bits by ``slot``, with their ``zeros`` and ``ones``, and all pairs of words by ``key``, with their number ``n``.

    A row has either; the other's slot or key is -1.
    """
    least = max(1.0, FREQUENT * total)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, n, held, size = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0
        for batch in batches:
            held.append((batch["key"].to_numpy(), batch["n"].to_numpy()))
            size += len(batch)
            if size > max(COUNTED, len(keys)):
                keys, n = add_up(*map(np.concatenate, zip((keys, n), *held)))
                held, size = [], 0
        keys, n = add_up(*map(np.concatenate, zip((keys, n), *held)))
        for bits in frequent_bits(keys, n, alphabet.value, least):
            yield bits.assign(key=-1, n=0)
        if isinstance(alphabet.value, Words):
            pair = keys >> SYMBOL_BITS + 40 == 2
            yield pd.DataFrame({"slot": -1, "zeros": 0, "ones": 0, "key": keys[pair], "n": n[pair]})

    counted = count_contexts(texts.where(~teaches_weights(F.col("text"))), alphabet)
    return counted.repartition(partitions(total), F.shiftright("key", SYMBOL_BITS)).mapInPandas(find, "slot int, zeros long, ones long, key long, n long")


def partitions(total: int) -> int:
    return 8 + total // (2 * COUNTED)


def learn(texts: DataFrame, alphabet: Words | Letters, contexts: int, total: int, summed: DataFrame | None = None) -> Model:
    """A model of a column ``text`` with about ``total`` symbols; ``summed`` are its sums by context, if at hand."""
    context = texts.sparkSession.sparkContext
    summed = summed or sum_contexts(texts, context.broadcast(alphabet), total)
    found = summed.where("slot >= 0").select("slot", "zeros", "ones").toArrow()
    slot = found["slot"].to_numpy()
    zeros, ones = (small(np.bincount(slot, found[name].to_numpy(), 1 << SLOT_BITS)) for name in ("zeros", "ones"))
    model = Model(alphabet, zeros | ones.astype(np.uint16) << 8, contexts)
    first = context.broadcast(model)

    def refine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, used, fit = Model(first.value.alphabet, first.value.table, contexts), np.zeros(64), np.zeros(len(STRENGTHS))
        for step, part in enumerate(pieces(chain.from_iterable(batch["text"] for batch in batches), own.alphabet)):
            symbols, before, sizes = own.alphabet.read(part)
            for again in range(8 if step == 0 else 1):  # a small corpus is one piece
                guess, met = own.guess(symbols, before, step + again)
            used += met
            if isinstance(own.alphabet, Words):
                seen = used_before(symbols, sizes)
                fit += [adapted(guess, *seen, strength).sum() for strength in STRENGTHS]
        yield pd.DataFrame({"used": [used.tolist()], "fit": [fit.tolist()], "weights": [(own.weights * used).ravel().tolist()]})

    kept = texts.select("text").where(teaches_weights(F.col("text")))
    learned = kept.mapInPandas(refine, "used array<double>, fit array<double>, weights array<double>")
    sums = learned.select(F.posexplode(F.concat("used", "fit", "weights"))).groupBy("pos").agg(F.sum("col").alias("sum"))
    rows = dict(sums.collect())
    if rows:
        used, fit, weights = np.split(np.array([rows[i] for i in range(len(rows))]), [64, 64 + len(STRENGTHS)])
        model.weights = np.where(used > 0, weights.reshape(contexts, 64) / np.maximum(used, 1), model.weights).astype(np.float32)
        if fit.any():
            model.strength = STRENGTHS[fit.argmax()]
    return model


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Scores each row of doc_id and text; the model learns from rows where ``training`` holds."""
    context = docs.sparkSession.sparkContext
    counts = F.when(training, 1).otherwise(0).alias("counts")
    vocabulary = stored(count_words(docs.select("text", counts), text_tokens), "vocabulary")
    seen = F.col("n") > 0
    total, kinds, letters = vocabulary.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(seen), F.coalesce(F.sum(F.when(seen, F.octet_length("word") + 1)), F.lit(0))
    ).first()
    frequent = (F.col("n") >= max(1, FREQUENT * total)) & (F.col("word") != END.decode())
    table = vocabulary.where(frequent).toArrow()
    known = {word.encode(): n for word, n in zip(table["word"].to_pylist(), table["n"].to_pylist())}
    ends = vocabulary.where(F.col("word") == END.decode()).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    others = vocabulary.where(~frequent & (F.col("word") != END.decode()))
    rare, once = others.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 1)).first()

    words = Words(known | {END: ends, RARE: rare})
    base = np.array([log((n + 0.1) / (total + 0.1 * (kinds + 1))) / log(10) for n in (known | {END: ends, RARE: 0}).values()])
    base = base[np.argsort([words.ids[word] for word in (*known, END, RARE)])]
    least = max(1.0, FREQUENT_PAIR * total)
    summed = stored(sum_contexts(docs.where(training), context.broadcast(words), total), "contexts")
    pairs = summed.where("key >= 0").select((F.col("key").bitwiseAND(F.lit((1 << 2 * SYMBOL_BITS) - 1))).alias("key"), "n")
    texts = context.broadcast((learn(docs.where(training), words, 3, total, summed), Followers(pairs, len(words.ids), least), base))
    spelling = context.broadcast(learn(vocabulary.where(seen).select(F.col("word").alias("text")), Letters(), 4, letters))

    @F.pandas_udf("n_tokens long, n_known long, base double, n_bytes long, score double, rare array<string>, pairs array<long>")
    def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, followers, base = texts.value
        ids = model.alphabet.ids
        for batch in batches:
            rows = []
            for part in pieces(batch, model.alphabet):
                symbols, before, sizes = model.alphabet.read(part)
                keys, first, again = np.unique((before[-1] & (1 << SYMBOL_BITS) - 1) << SYMBOL_BITS | symbols, return_index=True, return_inverse=True)
                guess, total = followers.discounted(model.guess(symbols[first], [c[first] for c in before])[0], keys)
                times, place = used_before(symbols, sizes)
                guess = adapted(guess[again], times, place, model.strength)
                # A count that is joined later adds to the probability; its weight is on the log scale.
                rest = np.flatnonzero(total[again] > 0) if least > 1 else np.zeros(0, np.int64)
                weight = -guess[rest] - np.log(total[again[rest]] * (1 + place[rest] / model.strength))
                steps = np.rint((np.clip(weight, -WEIGHT_LIMIT, WEIGHT_LIMIT) + WEIGHT_LIMIT) * WEIGHT_STEPS).astype(np.int64)
                open_pairs = np.split(keys[again[rest]] << WEIGHT_BITS | steps, np.searchsorted(rest, np.cumsum(sizes)[:-1]))
                guess /= log(10)
                opens, common = np.cumsum(sizes) - sizes, symbols != ids[RARE]
                in_count = common & ((symbols != ids[END]) | (ends > 0))
                sums = [np.add.reduceat(x, opens).tolist() for x in (in_count.astype(np.int64), np.where(common, base[symbols], 0), guess)]
                odd = [[w.decode() for w in tokens if w not in ids] for tokens in part]
                rows += zip(sizes.tolist(), *sums, odd, open_pairs)
            result = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base", "score", "rare", "pairs"])
            result.insert(3, "n_bytes", [len((text or "").encode("utf-8", "replace")) for text in batch])
            yield result

    @F.pandas_udf("double")
    def spell(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = spelling.value
        for batch in batches:
            found = [np.zeros(0)]
            for part in pieces(batch, model.alphabet):
                symbols, before, sizes = model.alphabet.read(part)
                found.append(np.add.reduceat(model.guess(symbols, before)[0], np.cumsum(sizes) - sizes) / log(10))
            yield pd.Series(np.concatenate(found))

    # Words that stand once tell how often a rare word is one that was never seen.
    new = (once + 1) / (rare + 2) if rare else 1.0
    spelled = F.log10(F.lit(new)) + F.col("spelled")
    listed = F.log10(F.lit(new) * F.pow(F.lit(10.0), "spelled") + F.lit((1 - new) / max(1, rare)) * F.col("n"))
    rest = others.withColumn("spelled", spell("word")).select(
        "word", "n", F.log10((F.col("n") + 0.1) / F.lit(total + 0.1 * (kinds + 1))).alias("base"),
        F.when(F.col("n") > 0, listed).otherwise(spelled).alias("score"),
    )

    # Rows get numbers of their own, as an id may be missing or stand twice.
    row = F.monotonically_increasing_id().alias("row")
    first = stored(docs.select(row, "doc_id", (~training).alias("held_out"), look_up("text").alias("f")), "looked-up")
    found = first.select("row", F.explode("f.rare").alias("word")).join(rest, "word").select("row", seen.cast("long").alias("n_known"), "base", "score")
    if least > 1:
        parts, key = partitions(total), F.shiftright("pair", WEIGHT_BITS)
        opened = first.select("row", F.explode("f.pairs").alias("pair")).repartition(parts, key)
        counted = pairs.where(F.col("n") < least).repartition(parts, "key").hint("shuffle_hash")
        weight = F.col("pair").bitwiseAND(F.lit((1 << WEIGHT_BITS) - 1)) / WEIGHT_STEPS - WEIGHT_LIMIT
        gain = F.log1p((F.col("n") - DISCOUNT) * F.exp(weight)) / log(10)
        gains = opened.join(counted, key == F.col("key")).groupBy("row").agg(F.sum(gain).alias("gain"))
        found = found.union(gains.select("row", F.lit(0).cast("long"), F.lit(0.0), "gain"))
    joined = found.groupBy("row").agg(F.sum("n_known").alias("n_known"), F.sum("base").alias("base"), F.sum("score").alias("score"))
    plus = lambda name: (F.col(f"f.{name}") + F.coalesce(F.col(f"o.{name}"), F.lit(0)))
    return first.alias("d").join(joined.alias("o"), F.expr("d.row = o.row"), "left").select(
        "d.doc_id", "held_out", "f.n_tokens", plus("n_known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        plus("base").alias("base_score"), plus("score").alias("score"), "f.n_bytes",
        F.try_divide(plus("score") * -log2(10), F.col("f.n_bytes")).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability and bits per byte of every document, with a model of nine tenths of them."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return score_texts(docs, ~held_out(F.col("doc_id"), 10, 0))
