"""Near-duplicate classes against a comparison of all pairs.  All texts are made up for the tests."""

import random

from offerlake.llm import near_dedup


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def classes(texts):
    """The smallest document reachable from each, following links of links."""
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and both and 100 * both >= 75 * (len(a) + len(sets[j]) - both):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(texts))]


def test_a_large_group_of_edited_copies(spark):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(160):
        words = base.copy()
        for place in rng.sample(range(150), rng.randint(0, 9)):
            words[place] = f"x{i}y{place}"
        texts.append(" ".join(words[: rng.randint(110, 150)]))
    # A chain: each text resembles only its neighbours.
    texts += [" ".join(f"c{i}" for i in range(k * 12, k * 12 + 100)) for k in range(12)]
    texts += [texts[0], texts[3].upper(), "", None, " \n", "one two", "one two"]
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r["doc_id"]: r["component_id"] for r in found.collect()}
    wanted = classes(texts)
    assert len(set(wanted)) > 30 and got == dict(enumerate(wanted))
