"""Groups of similar vectors against a comparison of all pairs, on made-up names."""

import math
import random
from collections import Counter

import pytest

from tessera.operators.similarity import similar_groups


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9, 1.0])
def test_groups_equal_brute_force(spark, threshold):
    rnd = random.Random(int(threshold * 10))
    base = [[rnd.choice("abcdefghijklmnopqrstuvwxyz"[: rnd.choice([3, 26])]) + rnd.choice("xyz") for _ in range(rnd.randint(1, 12))] for _ in range(40)]
    names = {}
    for i in range(300):
        terms = list(rnd.choice(base))
        for _ in range(rnd.choice([0, 0, 1, 2])):
            terms[rnd.randrange(len(terms))] = rnd.choice("abc") + rnd.choice("xyz")
        names[i] = Counter([*terms, "common"])
    df = Counter(t for n in names.values() for t in n)
    vectors = {i: {t: k * math.log(301 / (df[t] + 1)) for t, k in n.items()} for i, n in names.items()}
    vectors = {i: {t: w for t, w in v.items() if w > 0} for i, v in vectors.items()}
    length = {i: math.sqrt(sum(w * w for w in v.values())) for i, v in vectors.items()}
    label = {i: i for i, v in vectors.items() if v}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in label:
        for j in label:
            if i < j and round(sum(w * vectors[j].get(t, 0) for t, w in vectors[i].items()) / length[i] / length[j], 6) >= threshold:
                a, b = sorted((root(i), root(j)))
                label[b] = a
    rows = [(i, t, df[t], w) for i, v in vectors.items() for t, w in v.items()] + [(999, "common", 300, 0.0)]
    got = similar_groups(spark.createDataFrame(rows, "id long, term string, df long, weight double"), threshold).collect()
    assert {r.id: r.group for r in got} == {i: root(i) for i in label}
