"""Test batch decoding against a per-prompt, token-by-token reference. The dialogue data is synthetic."""

import math
import string
from collections import Counter
from os.path import commonprefix

import numpy as np
from modelyard.operators.prefix_decoding import decode_replies
from modelyard.operators.reply_scorers import VotingScorer
from modelyard.plans.dialogue.models import qa_prefix_decode
from tests.helpers import assert_rows_close, read_table_records, to_sorted_tuples


def tokens(text: str) -> list[str]:
    normalised = text.lower().translate(str.maketrans("", "", string.punctuation))
    return [word.decode() for word in normalised.encode().split()]


def reference_reply(prompt: str, pairs: list[tuple], max_tokens: int) -> tuple:
    prefix_lengths = [
        len(commonprefix([tokens(prompt)[:100], tokens(question)]))
        for question, _ in pairs
    ]
    max_prefix_length = max(prefix_lengths, default=0)
    candidates = [
        tokens(f"{answer} eos")
        for (_, answer), length in zip(pairs, prefix_lengths)
        if length == max_prefix_length
    ]
    reply, log_prob, reached_eos = [], 0.0, False
    while len(reply) < max_tokens and candidates and not reached_eos:
        votes = Counter(
            candidate[len(reply)]
            for candidate in candidates
            if candidate[: len(reply)] == reply
        )
        next_token = max(sorted(votes), key=votes.get)
        log_prob += math.log(votes[next_token] / votes.total())
        if not (reached_eos := next_token == "eos"):
            reply.append(next_token)
    return max_prefix_length, " ".join(reply), len(reply), reached_eos, log_prob


def test_decoded_replies_match_voting_reference(spark, odd_dir):
    rows = read_table_records(odd_dir, "qa_pairs")
    pairs = [
        (row["question"], row["answer"]) for row in rows if None not in row.values()
    ]
    expected = sorted(
        (row["pair_id"], source, *reference_reply(row[source], pairs, 100))
        for row in rows
        for source in ("question", "answer")
        if row[source] is not None
    )
    assert {(99, True), (100, False), (0, True)} <= {row[4:6] for row in expected}
    assert_rows_close(
        to_sorted_tuples(qa_prefix_decode(spark, odd_dir), "pair_id", "source"),
        expected,
    )


def test_replies_are_empty_without_training_pairs(spark):
    scorer = VotingScorer.fit(
        spark.createDataFrame([], "question string, answer string"), 100
    )
    replies_df = decode_replies(
        spark.createDataFrame([(1, "hi")], ["key", "text"]), ["key"], "text", scorer, 5
    )
    assert to_sorted_tuples(replies_df) == [(1, "hi", 0, "", 0, False, 0.0)]
