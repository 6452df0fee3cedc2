import random
import re
from collections import Counter

from liftframe.llm import collocations
from liftframe.llm.collocations import PhraseTrie, count_phrases, mine_collocations


def mined_plainly(rows, least, absorbed, most):
    """The same phrases counted and scored one by one."""
    counts, found = {}, []
    for text, lang in rows:
        f = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            f.update(" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if " " not in p)
        frequent = {p: a for p, a in f.items() if " " in p and a >= least}
        kept = []
        for phrase, a in frequent.items():
            words = phrase.split(" ")
            longer = [b for p, b in frequent.items() if p.count(" ") > phrase.count(" ") and f" {phrase} " in f" {p} "]
            if any(100 * b >= absorbed * a for b in longer):
                continue
            cuts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            kept.append((-score, -a, phrase.encode(), phrase, a, l, r))
        found += [(lang, i + 1, p, a, l, r, n, -s) for i, (s, _, _, p, a, l, r) in enumerate(sorted(kept)[:most])]
    return sorted(found)


def made_texts():
    rng = random.Random(11)
    vocabulary = ["New", "york", "city", "hall", "é", "ß.", "a,b", "of", "the", "THE", "und\n", "x\ty", "!?", "z\r\nq"]
    texts = [(" ".join(rng.choices(vocabulary, range(1, 15), k=rng.randint(0, 80))), rng.choice(["en", "de", None, "und"])) for _ in range(150)]
    return texts + [(None, "en"), ("", None), (" \t", "fr"), ("one", "it"), ("a b c " * 3000, "en"), *texts[:5]]


def test_equals_plain_counting(spark):
    texts = made_texts()
    rows = spark.createDataFrame([(*t, 1) for t in texts], "text string, lang string, phrase int").repartition(3)
    assert sorted(map(tuple, mine_collocations(rows, 10, 50, 40).collect())) == mined_plainly(texts, 10, 50, 40) != []
    assert mine_collocations(rows.limit(0)).count() == 0


def test_small_tries_spill_into_many_partitions(spark):
    rows = spark.createDataFrame(made_texts(), "text string, lang string").coalesce(1)
    small = count_phrases(rows, 2, most_phrases=50, part_bytes=500)
    assert sorted(map(str, small.collect())) == sorted(map(str, count_phrases(rows, 2).collect()))


def test_trie_bursts_and_spills_whole_subtrees():
    rng = random.Random(2)
    words = [rng.choice([0, 1, 2, 1025, *range(900)]) % rng.choice([7, 2000]) for _ in range(5000)]
    trie = PhraseTrie(container_size=20)
    for begin in range(0, 5000, 500):
        trie.add(collocations.np.array(words[begin : begin + 500]))
    assert len(trie.burst_branches) and len(trie.burst_words) and trie.size == sum(map(len, trie.containers.values()))
    before = trie.size
    keys, counts = trie.spill(leave=100)
    rest, more = trie.spill()
    assert len(keys) + len(rest) == before and 0 < len(rest) <= 100 and (keys[1:] > keys[:-1]).all()
    assert counts.sum() + more.sum() == sum(w > 0 for w in words) and not set(keys) & set(rest)


def test_runs_of_pairs_and_triples_fill_all_partitions():
    words = [b".", *[b"w%d" % i for i in range(1, 400)]]
    first, second, third = collocations.np.array([(i, 7 * i % 399 + 1, i % 7 and 400 - i) for i in range(1, 400)]).T
    keys = collocations.np.sort(first << 42 | second << 21 | third)
    runs = collocations._runs("en", keys, collocations.np.full(len(keys), 300), words, 4).to_pylist()
    sizes = Counter()
    for run in runs:
        sizes[run["part"]] += len(collocations._unpacked(run["counts"]))
    assert max(sizes.values()) < 2.5 * sum(sizes.values()) / 16
    merged = collocations._merge(collocations.pa.Table.from_pylist(runs * 2), 1)
    assert sum(n for n, second in zip(merged["n"].to_pylist(), merged["second"].to_pylist()) if second == 0) == 2 * 2 * 300 * 399
