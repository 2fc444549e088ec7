"""License notices, personal data and benchmark questions found in texts.  All personal data is made up."""

import re

from tarmac.llm.decontamination import find_leaks
from tarmac.llm.licenses import PHRASES, find_licenses
from tarmac.llm.pii import find_personal_data

from .rows import BENCHMARK, ODD_TEXTS, documents, sentence


def test_license_phrases_and_notices(spark):
    notice = (
        "Permission is hereby granted, free of charge, to every person who gets a copy of this software and associated"
        " documentation files, to deal in the Software without restriction"
    )
    texts = [
        f"{sentence(1)} Released UNDER the MIT-License. under the mit license {sentence(2)}",
        "Apache License, Version 2.0 or CC BY-NC 4.0",
        "under the MIT",
        f"{sentence(3)}. {notice} {sentence(4)}",
        "GNU General Public License, version 3.",
        *ODD_TEXTS,
    ]
    rows = find_licenses(documents(spark, texts)).collect()
    phrases = {template.text: re.findall("[0-9a-z]+", template.text.lower()) for template in PHRASES}
    want = set()
    for i, text in enumerate(texts):
        words = re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        want |= {(i, t, at) for t, p in phrases.items() for at in range(len(words)) if words[at : at + len(p)] == p}
    assert {(r.doc_id, r.template, r.first_word) for r in rows if r.template in phrases} == want
    assert {(r.doc_id, r.label) for r in rows if r.template not in phrases} == {(3, "mit"), (4, "gpl-3")}


def test_similar_licenses_are_told_apart(spark):
    commons = "This work is licensed under {} Creative Commons Attribution{} 4.0 International License."
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation"
    wanted = [
        (commons.format("a", ""), ["cc-by"]),
        (commons.format("a", "-ShareAlike"), ["cc-by-sa"]),
        (commons.format("a", "-NonCommercial"), ["cc-by-nc"]),
        (commons.format("the", "-Share Alike"), ["cc-by-sa"]),
        (commons.format("a", "-NonCommercial-ShareAlike"), ["cc-by-nc-sa"]),
        (commons.format("a", "-NoDerivatives"), ["cc-by-nd"]),
        (commons.format("a", "") + commons.format("a", "-ShareAlike") + commons.format("a", ""), ["cc-by", "cc-by", "cc-by-sa"]),
        (gnu.format(""), ["gpl"]),
        (gnu.format("Lesser "), ["lgpl"]),
        # The same few words again and again are no notice.
        ("licensed under a Creative Commons, " * 9, []),
    ]
    texts = [f"{sentence(i)} {text} {sentence(i + 50)}" for i, (text, _) in enumerate(wanted)]
    rows = find_licenses(documents(spark, texts)).collect()
    assert [sorted(r.label for r in rows if r.doc_id == i) for i in range(len(texts))] == [labels for _, labels in wanted]


def _luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data(spark):
    texts = [
        "mail a.b@c.example.org, x@y.z_q@w.example é👧 bob@example.com.",
        "hosts 10.0.0.255 and 300.1.1.1 and 1.2.3.4.5.6.7.8 or 0001.2.3.4",
        "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 378282246310005",
        "call +1 (017) 555-7713 or +12 or +44 20 7946 0958 now",
        "account DE89 3704 0044 0532 0130 00 but not DE89 3704 0044 0532 0130 01",
        "IBAN BE68539007547034 BIC or BE68 5390 0754 7034 AND MORE",
        "phone: 212-555-0142 but order 212-555-0143 " + "." * 50 + " 212-555-0144",
        *ODD_TEXTS,
    ]
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and _luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    want = {
        (i, kind, *m.span())
        for i, text in enumerate(texts)
        if len(text or "") < 40_000
        for kind, (pattern, fits) in patterns.items()
        for m in re.finditer(pattern, text or "")
        if fits(m[0])
    }
    rows = find_personal_data(documents(spark, texts)).collect()
    assert {(r.doc_id, r.kind, r.start, r.end) for r in rows if r.kind in patterns} == want
    accounts = {r.found: (r.start, r.end) for r in rows if r.kind == "iban"}
    assert accounts == {"DE89 3704 0044 0532 0130 00": (8, 35), "BE68539007547034": (5, 21), "BE68 5390 0754 7034": (29, 48)}
    assert "212-555-0142" in {r.found for r in rows if r.kind == "local_phone"}
    assert "212-555-0144" not in {r.found for r in rows}


def test_benchmark_questions_with_other_values(spark):
    question = (
        "A train leaves the station with Anna at 40 km per hour and stops after 40 minutes, then Anna walks for the"
        " remaining 3 km of her way back to the old house near the river"
    )
    other = question.replace("Anna", "Peter").replace("40", "75").replace("3 km", "8 miles")
    benchmark = spark.createDataFrame([(1, question), (2, sentence(9, 40)), (3, None), (4, "two words"), (1, question)], BENCHMARK)
    texts = [
        f"{sentence(1)} {question} {sentence(2)}",
        f"{sentence(3)}. {other}. {sentence(4)}",
        sentence(9, 40).upper().lower(),
        f"{sentence(5)} A train leaves the station with Anna at noon {sentence(6)}",
        *ODD_TEXTS,
    ]
    rows = find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.same_values) for r in rows} == {(0, 1, True), (1, 1, False), (2, 2, True)}


def test_short_benchmark_questions(spark):
    items = ["What is 37 * 12 + 5?", "What is the capital of France? Paris", "12 15 18 21 24 27 30"]
    benchmark = spark.createDataFrame(list(enumerate(items)), BENCHMARK)
    texts = [
        f"{sentence(1)} {items[0]} {sentence(2)}",
        f"Question: {items[1]}",
        f"{items[1]}",
        f"{sentence(3)} 9 {items[2]}, 33",
        "What is 37 * 12 + 6? 12 15 18 21 24 27 31",
        *ODD_TEXTS,
    ]
    rows = find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.share, r.same_values) for r in rows} == {(0, 0, 1, True), (1, 1, 1, True), (2, 1, 1, True), (3, 2, 1, True)}
    assert {r.doc_id: r.first_word for r in rows} == {0: 60, 1: 1, 2: 0, 3: 61}


def test_numbers_do_not_stand_for_names(spark):
    question = "then {} told the others that {} met the man while {} saw the old house"
    benchmark = spark.createDataFrame([(0, question.format("Anna", "Boris", "Clara"))], BENCHMARK)
    texts = [question.format("Dora", "Erik", "Fiona"), question.format(5, 7, 9)]
    rows = find_leaks(documents(spark, texts), benchmark).collect()
    assert [(r.doc_id, r.same_values) for r in rows] == [(0, False)]


def test_values_after_inserted_words_are_compared(spark):
    question = "the merchant walks {}into the old town and then the buyer pays {} coins for the bread while the baker gives {} coins back to him"
    benchmark = spark.createDataFrame([(0, question.format("", 12, 30))], BENCHMARK)
    texts = [question.format("very slowly ", a, b) for a, b in [(12, 30), (47, 81)]] + [question.format("", 12, 30)]
    rows = find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.same_values) for r in rows} == {(0, True), (1, False), (2, True)}


def test_items_of_few_words_match_word_for_word(spark):
    benchmark = spark.createDataFrame([(0, "What is 2+2?"), (1, "Define entropy"), (2, "?!"), (3, "What is 3+2?")], BENCHMARK)
    texts = ["Tell me: what is 2 + 2", "what is 2+3", "is 2+2 what", "DEFINE entropy, please", "entropy define", *ODD_TEXTS]
    rows = find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.same_values) for r in rows} == {(0, 0, 2, True), (3, 1, 0, True)}
