"""Decontamination, sampled segmentations, licence scan and URL rules on small made-up rows."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from blockwise.llm import decontamination, licences, segmentation, url_filter

ODD = "doc_id long, text string, items string, N_HIT string"


def reference_hits(text, items, window):
    """Looks for every window at every word."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, body in items:
        own = split(body)
        size = min(window, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[k:k + size]:
                    hit |= set(range(at, at + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("item_bytes", [1 << 19, 60])
def test_benchmark_hits_equal_brute_force(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(decontamination, "ITEM_BYTES", item_bytes)
    rng = random.Random(2)
    some = lambda n: "".join(rng.choice(["Aa", "b", "cÉ", "7d", "aa"]) + rng.choice([" ", "-", ", \n", "_"]) for _ in range(n))
    items = [(k, some(rng.choice([2, 4, 6, 9]))) for k in range(8)] + [(30, None), (31, ""), (32, "?!"), (10, "b b b b"), (9, "b b b b")]
    texts = [some(rng.randrange(60)) for _ in range(60)] + [None, "", "...", items[0][1]]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], ODD)
    found = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), window=5)
    for r in found.collect():
        assert (r.n_words, r.n_hit, list(r["items"])) == reference_hits(texts[r.doc_id], items, 5)
        passages = [texts[r.doc_id][a:b] for a, b in r.hit_offsets]
        assert sum(len(decontamination.normal_words(p)) for p in passages) == r.n_hit
    assert decontamination.find_contamination(docs.limit(0), spark.createDataFrame([], "item_id long, text string")).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return segmentation.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), sharpness=0.3)


def all_segmentations(vocabulary, text):
    """Every segmentation into pieces with its probability."""
    score = {vocabulary.pieces[i].decode(): (int(i), vocabulary.log_prob[i]) for i in np.flatnonzero(vocabulary.ordinary)}
    out = {}

    def go(rest, ids, total):
        if not rest:
            out[tuple(ids)] = math.exp(total)
        for n in range(1, len(rest) + 1):
            if rest[:n] in score:
                i, s = score[rest[:n]]
                go(rest[n:], [*ids, i], total + s)

    go(" " + text, [], 0.0)
    mass = sum(out.values())
    return {k: v / mass for k, v in out.items()}


def test_samples_follow_the_distribution_without_replacement(vocabulary):
    lattice, exact, runs = segmentation.Lattice(vocabulary), all_segmentations(vocabulary, "the cats"), 4000
    found = segmentation.sample_segmentations(lattice, list(range(runs)), ["the cats"] * runs, 2)
    first = Counter(tuple(s[0][0].tolist()) for s in found)
    second = Counter(tuple(s[1][0].tolist()) for s in found)
    assert all(s[0][0].tolist() != s[1][0].tolist() for s in found)
    assert math.isclose(found[0][0][1], math.log(exact[tuple(found[0][0][0].tolist())]), abs_tol=1e-4)
    for ids, p in sorted(exact.items(), key=lambda x: -x[1])[:6]:
        later = sum(q * p / (1 - q) for other, q in exact.items() if other != ids)
        for count, expected in ((first[ids], p), (second[ids], later)):
            assert abs(count / runs - expected) < 5 * math.sqrt(expected / runs) + 1e-3


def test_few_segmentations_are_all_found(vocabulary):
    exact = all_segmentations(vocabulary, "cat")
    own = segmentation.sample_segmentations(segmentation.Lattice(vocabulary), [1], ["cat"], 1000)[0]
    assert {tuple(s[0].tolist()) for s in own} == set(exact)
    assert all(s[2] == 0 for s in own)


def test_texts_survive_encoding_and_decoding(spark, vocabulary):
    texts = ["Plain words.", " two  spaces ", "\n\n", "▁ 字𠀀é", "<s> </s>", "a" * 5000, "", None, "Plain words."]
    df = spark.createDataFrame([(k % 8, t, "x", "y") for k, t in enumerate(texts)], "doc_id long, text string, ids string, Segmentations string")
    rows = segmentation.encode(df, vocabulary, samples=3).collect()
    assert all(s.decodes and segmentation.decode_ids(vocabulary, s.ids) == r.text for r in rows for s in r.segmentations or [])
    assert [None if r.segmentations is None else bool(r.segmentations) for r in rows] == [True] * 6 + [False, None, True]
    assert rows[0].segmentations == segmentation.encode(df.repartition(3), vocabulary, samples=3).where("doc_id = 0").first().segmentations
    assert segmentation.encode(df.limit(0), vocabulary).count() == 0
    back = segmentation.decode(spark.createDataFrame([(rows[0].segmentations[0].ids,), (None,)], "ids array<int>"), vocabulary)
    assert [r.text for r in back.collect()] == ["Plain words.", None]


def test_licences_are_found_whatever_their_typography(spark):
    mit = next(r.text for r in licences.known_licences(spark).collect() if r.licence == "MIT" and len(r.text) > 500)
    texts = ["Copyright (c) 2001 Someone\n\n" + mit.upper().replace(",", " ,\n"), "One line.\nlicenced? no\nLICENSED under the Apache Licence -- version 2.0\n", None, "", "??", "Released under the MIT License."]
    df = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], "doc_id long, text string, part string, Licence string")
    assert sorted(map(tuple, licences.find_licences(df).collect())) == [(0, 0, "MIT"), (1, 3, "Apache-2.0"), (5, 0, "MIT")]
    assert licences.find_licences(df.limit(0)).count() == 0


MIT = """MIT License

Copyright (c) 2019 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
ISC = """ISC License

Copyright (c) 2019, Someone

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""


def test_licences_are_found_as_they_are_published(spark):
    """The copyright holders are made up for this test."""
    holders = ["Copyright Someone", "Copyright The Some Authors\nAll rights reserved.", "© Someone", "(c) 2019 Someone", "Copyright: 2019 Someone"]
    texts = [MIT, ISC, *(MIT.replace("Copyright (c) 2019 Someone", h) for h in holders), MIT.replace("MIT License", "The MIT License (MIT)"),
             MIT.replace("AUTHORS OR COPYRIGHT", "AUTHORS OR\nCOPYRIGHT"), MIT.replace("subject to", "subject to some")]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(k, 0, "ISC" if k == 1 else "MIT") for k in range(len(texts) - 1)]


BSD = """Copyright (c) 2019, Someone
All rights reserved.

Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:

* Redistributions of source code must retain the above copyright notice, this
  list of conditions and the following disclaimer.

* Redistributions in binary form must reproduce the above copyright notice,
  this list of conditions and the following disclaimer in the documentation
  and/or other materials provided with the distribution.

* Neither the name of Some Company nor the names of its contributors may be used
  to endorse or promote products derived from this software without specific
  prior written permission.

THIS SOFTWARE IS PROVIDED BY SOME COMPANY AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL SOME COMPANY BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""


def test_full_texts_of_common_licences_are_found(spark):
    """The company is made up for this test."""
    known = {}
    for r in licences.known_licences(spark).collect():
        known[r.licence] = max(known.get(r.licence, ""), r.text, key=len)
    names = ["Apache-2.0", "BSD-2-Clause", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Unlicense"]
    short = known["Apache-2.0"].split("APPENDIX")[0]
    moved = known["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")
    texts = [("BSD-3-Clause", BSD), ("Apache-2.0", short), ("GPL-2.0", moved), *((n, known[n]) for n in names)]
    found = licences.find_licences(spark.createDataFrame([(k, t) for k, (_, t) in enumerate(texts)], "doc_id long, text string"))
    assert sorted(map(tuple, found.where("part = 0").collect())) == [(k, 0, n) for k, (n, _) in enumerate(texts)]


RULES = [url_filter.Rule("net", "/", "block"), url_filter.Rule("example.net", "/en/", "allow"), url_filter.Rule("org", "/fr/", "allow")]


def test_longest_rule_wins(spark):
    urls = {"http://a.Example.NET/en/x?y": ("a.example.net", "/en/x", "example.net/en/"), "http://example.net/de/": ("example.net", "/de/", "net/"),
            "http://badexample.net": ("badexample.net", "", None), "https://x.org/fr/#a": ("x.org", "/fr/", "org/fr/"), "x.org/fr/": ("", "", None),
            "http://x.org?u=http://y.net/": ("x.org", "", None), "s://h/p://q.net/": ("h", "/p://q.net/", None)}
    df = spark.createDataFrame([(u, "x") for u in urls] + [(None, "x")], "url string, Host string")
    got = url_filter.apply_rules(df, RULES).collect()
    assert {r.url: (r.host, r.path, r.rule) for r in got} == urls | {None: ("", "", None)}


def test_models_tell_urls_apart(spark):
    rng = random.Random(1)
    name = lambda letters: "".join(rng.choices(letters, k=9))
    rows = [(k, f"http://{name('abcde')}.org/fr/{name('abc')}" if k % 2 else f"http://{name('vwxyz')}.net/{name('xyz')}") for k in range(400)]
    rows += [(1000 + k, f"http://{name('abcde')}.com/{name('abc')}") for k in range(20)] + [(2000 + k, f"http://{name('vwxyz')}.com/{name('xyz')}") for k in range(20)]
    rows += [(3000, None), (3001, "no address"), (None, "http://a.net/")]
    df = spark.createDataFrame(rows, "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.filter_urls(df, RULES).collect()}
    assert {got[1000 + k] for k in range(20)} == {"allow"} and {got[2000 + k] for k in range(20)} == {"block"}
    # No rule fits the null URL and the one without a host; the models judge them.
    assert {got[3000], got[3001]} <= {"allow", "block"} and got[None] == "block"
    assert url_filter.filter_urls(df.limit(0), RULES).count() == 0


def test_models_read_the_query(spark):
    rows = [(k, f"http://x.org/fr/?q=aaa{k}" if k % 2 else f"http://y.net/?q=zzz{k}") for k in range(200)]
    df = spark.createDataFrame(rows + [(-1, "http://z.com/?q=aaa7"), (-2, "http://z.com/?q=zzz7"), (-3, "q=aaa"), (-4, "q=zzz")], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.filter_urls(df, RULES).where("page_id < 0").collect()}
    assert got == {-1: "allow", -2: "block", -3: "allow", -4: "block"}


def test_window_ratios_equal_a_plain_model(spark):
    rng = random.Random(4)
    size = url_filter.ORDER
    windows = {"".join(rng.choices("aab", k=size)): (rng.randrange(4), rng.choice([0, 0, 5])) for _ in range(40)}

    def chance(window, kind):
        """Witten-Bell smoothing as defined, from the empty context up."""
        p = 1 / url_filter.ALPHABET
        for k in range(1, size + 1):
            context, char = window[-k:-1], window[-1]
            followers = {}
            for other, counts in windows.items():
                if other[:-1].endswith(context):
                    followers[other[-1]] = followers.get(other[-1], 0) + counts[kind]
            total, others = sum(followers.values()), sum(n > 0 for n in followers.values())
            p = (followers.get(char, 0) + others * p) / (total + others) if total else p
        return p

    df = spark.createDataFrame([(w, *n) for w, n in windows.items()], "gram string, accepted long, rejected long")
    got = {r.gram: r.ratio for r in url_filter.window_ratios(df).collect()}
    assert got.keys() == windows.keys()
    assert all(abs(got[w] * url_filter.UNIT - math.log(chance(w, 0) / chance(w, 1))) < 1e-5 for w in windows)


def test_single_digits_match_no_licence(spark):
    texts = ["1 " * 50_000, "2" * 100_000, "mit " * 50_000 + "license"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert licences.find_licences(df).count() == 0
