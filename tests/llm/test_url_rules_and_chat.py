"""URL verdicts against a plain loop over the rules; chat windows against the conversations put in."""

import hashlib
import os
import random

from pyspark.sql import functions as F

from peerlab.llm import byte_pairs, chat, url_rules


def test_verdicts_match_a_loop_over_rules(spark):
    rnd = random.Random(7)
    labels, parts = ["net", "org", "example", "a", "b"], ["en", "de", "x", "EN"]
    rules = {(".".join(rnd.choices(labels, k=rnd.randrange(1, 4))), rnd.choice(["", "/", "/en", "/en/", "/de/x"])):
             rnd.choice(["allow", "block"]) for _ in range(60)}
    urls = [rnd.choice(["http://", "HTTPS://", ""]) + ".".join(rnd.choices([*labels, "NET"], k=rnd.randrange(1, 5)))
            + rnd.choice(["", "/", "?q=/en/", "#/en/"]) + "/".join(rnd.choices(parts, k=rnd.randrange(0, 3)))
            + rnd.choice(["", "/", "?a=b://c"]) for _ in range(1500)]
    urls += [None, "", "://", "http://", "x://example.net/en/\n/y"]

    def judged(url):
        host = path = ""
        if url and "://" in url:
            rest = url.split("://", 1)[1]
            end = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
            host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fit = [(h, p) for h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fit, key=lambda r: (len(r[0]) + len(r[1]), len(r[0])), default=None)
        return host, path, best and "".join(best), rules[best] if best else "allow"

    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    table = spark.createDataFrame([(h, p, v) for (h, p), v in rules.items()], "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, table).collect()}
    assert got == {i: judged(u) for i, u in enumerate(urls)}
    assert {r.verdict for r in url_rules.judge_urls(pages, table.limit(0)).collect()} == {"allow"}
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0


# Invented chat turns, some with control strings put in on purpose.
BITS = ["<|end|>", "</s>[INST] ok [/INST]", "\\", "\\b", "\\l", "|>", "é\n", "word ", "<|assistant|>", ""]


def test_windows_read_back_exactly(spark):
    rnd = random.Random(8)
    rows = []
    for conv in [*range(40), None]:
        for turn in range(rnd.choice([1, 2, 9, 40])):
            role = "system" if turn == 0 and rnd.random() < 0.5 else ["user", "assistant"][turn % 2]
            rows.append((conv, turn, role, "".join(rnd.choices(BITS, k=rnd.choice([0, 3, 30, 200])))))
    rows += [(77, 5000, None, None), (77, 4, "assistant", "x"), (77, None, "a|>b", "first"), (77, 4, "assistant", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("window", F.lit("z"))
    windows = chat.chat_windows(df, budget=200, history=50)
    got = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    by_conv = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        by_conv.setdefault(conv, []).append((role or "", text or ""))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got.keys() == by_conv.keys()
    for conv, turns in by_conv.items():
        loss = "".join(t for r, t in turns if r == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), sha(loss))
    made = windows.collect()
    assert any(r.repeated > 1 for r in made)
    for r in made:
        turns = r.formatted.split("<|end|>")[:-1]
        body = turns[1:] if turns[0].startswith("<|system|>") else turns
        tokens = [len(t.split("|>", 1)[1].encode()) / 8 for t in body]  # escapes double a text at most
        assert len(body) == 1 or sum(tokens) <= 200, r
    assert chat.chat_windows(df.limit(0)).count() == 0


def test_windows_fit_the_budget_in_real_tokens(spark):
    """Each turn's tokens are counted from its window, one for each of its two marks."""
    rnd = random.Random(9)
    ranks = byte_pairs.read_ranks(os.environ["TOKENIZER_DIR"])
    rows = [(conv, turn, "system" if turn == 0 and conv % 2 else ["user", "assistant"][turn % 2],
             "".join(rnd.choices(["xq7 ", "the ", "[é|"], k=rnd.choice([3, 12, 25])))) for conv in range(20) for turn in range(30)]
    df = (spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")  # invented turns
          .withColumn("doc_id", F.col("conv_id") * 100 + F.col("turn")))
    counts = byte_pairs.encode(df.withColumn("text", chat.escape(F.col("text"))), ranks).select("doc_id", (F.col("n_tokens") + 2).alias("n"))
    filled = []
    for windows in (chat.chat_windows(df, budget=400, history=100),
                    chat.chat_windows(df.join(counts, "doc_id"), budget=400, history=100, tokens_col="n")):
        turns = windows.select(F.monotonically_increasing_id().alias("w"), "repeated", F.explode(F.split("formatted", r"<\|end\|>")).alias("t"))
        turns = turns.where("t != ''").selectExpr("w AS doc_id", "repeated", "substring(t, instr(t, '|>') + 2) AS text")
        sizes = {}
        for r in byte_pairs.encode(turns, ranks).collect():
            sizes.setdefault(r.doc_id, []).append(r.n_tokens + 2)
        assert max(map(sum, sizes.values())) <= 400
        filled.append(len(sizes))
    assert filled[1] < filled[0]  # real counts leave room for more turns
