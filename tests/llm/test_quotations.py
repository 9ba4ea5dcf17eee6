"""Replies that quote part of a message, in mails made up for the tests."""

from __future__ import annotations

from fxflows.llm import quotations


def _parents(spark, mails: list[tuple[str, int, str]]) -> dict[str, str | None]:
    found = quotations.conversations(spark.createDataFrame(mails, "message_id string, sent int, text string"))
    return {r.message_id: r.parent_id for r in found.collect()}


def test_trimmed_and_interleaved_quotations(spark):
    mails = [
        ("z", 0, "Hello,\n\nThe printer is broken."),
        ("a", 1, "Hello,\n\nShall we meet?\n\nBring the plans."),
        ("last", 2, "> Bring the plans.\n\nWhich ones?"),
        ("between", 3, "> Shall we meet?\n\nYes.\n\n> Bring the plans.\n\nI will."),
        ("greeting", 4, "On Monday a wrote:\n> Hello,\n>\n> Shall we meet?\n\nNo."),
        ("deeper", 5, "> I will.\n>\n> > Bring the plans.\n\nThank you."),
    ]
    assert _parents(spark, mails) == {"z": None, "a": None, "last": "a", "between": "a", "greeting": "a", "deeper": "between"}


def test_equal_replies_are_told_apart_by_a_trimmed_quotation(spark):
    mails = [
        ("a", 1, "Tea?\n\nWith milk?"), ("b", 2, "Coffee?\n\nWith sugar?"),
        ("a1", 3, "Yes.\n\n> Tea?\n>\n> With milk?"), ("b1", 4, "Yes.\n\n> Coffee?\n>\n> With sugar?"),
        ("a2", 5, "Good.\n\n> Yes.\n>\n> > With milk?"), ("b2", 6, "Fine.\n\n> Yes.\n>\n> > With sugar?"),
    ]
    assert _parents(spark, mails) == {"a": None, "b": None, "a1": "a", "b1": "b", "a2": "a1", "b2": "b1"}
