import random
import re
from collections import Counter

from threadscope.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    inside = {i + j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(inside))


def prose(n):
    return " ".join(f"word{i}" for i in range(n)) + "."


def natural(n, seed=1):
    """Made-up text on one line whose words recur as often as in real prose."""
    draw, ranks = random.Random(seed), range(1, 5001)
    words = draw.choices([f"word{r}" for r in ranks], [1 / r for r in ranks], k=n)
    return " ".join(w + "." * (i % 15 == 14) for i, w in enumerate(words))


def judged(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.quality for r in quality.judge(rows).orderBy("doc_id").collect()]


def test_measures_match_brute_force(spark):
    texts = [None, "", " \n ", "a", "a\n\na\na ", prose(8) + "\n" + prose(8), "x " * 30, "é # ü $ \x1c d\r\nz",
             "\n".join([prose(30)] * 3), "w" * 200_000, prose(40_000) + " " + prose(9)]
    for text, got in zip(texts, judged(spark, texts), strict=True):
        assert tuple(got[m] for m in MEASURES) == brute(text)


def test_lines_are_cleaned_before_the_document_is_judged(spark):
    menu = "Home | News | Sport | About | Contact | Login"
    licence = "Licensed under the Example License."
    good, mostly_menu = judged(spark, [f"{menu}\n{prose(60)}\n{licence}", f"{prose(21)}\n" + "\n".join(
        " | ".join(f"entry{i}{j}" for j in range(9)) for i in range(20))])
    assert good.kept and good.clean_text == prose(60)
    assert good.removed_chars == len(menu) + len(licence)
    assert not mostly_menu.base_failed and not mostly_menu.kept


def test_line_faults():
    cases = {"navigation": "a | b | c | d", "symbols": "ab*** cd### ef%%%", "shouting": "BUY!! IT!! NOW!!",
             "repetition": "so " * 12, "boilerplate": "We use cookies to improve.", "punctuation": "plain " + "w v u " * 5}
    for fault in ("navigation", "symbols", "shouting", "repetition", "boilerplate"):
        assert quality.line_fault(cases[fault]) == fault
    assert quality.line_fault(" ".join(f"w{i}" for i in range(50))) == "punctuation"
    for fine in ("", "  ", "A title", "Is it 50% off? Yes & no.", prose(100), "WARNING: READ THIS!!"):
        assert quality.line_fault(fine) is None


def test_long_lines_may_reuse_their_words(spark):
    text = natural(30_000)
    assert 3 * len(set(text.split())) < len(text.split())
    got, = judged(spark, [text])
    assert got.kept and got.clean_text == text


def test_repetition_is_found_at_any_length():
    passage = natural(500)
    for line in ("so " * 5000, "buy this now " * 2000, " ".join([passage] * 4), natural(300) + " so" * 900):
        assert quality.line_fault(line) == "repetition"
    assert quality.line_fault(passage) is None


def test_a_boilerplate_phrase_costs_a_long_line_one_sentence_at_most(spark):
    notice, story, rest = "Read our privacy policy.", "A " + prose(60), "Then " + prose(90)[len(prose(61)):]
    endless = f"{story[:-1]} powered by {rest}"
    middle, last, whole = judged(spark, [f"{story} {notice} {rest}", f"{story} {notice}", endless])
    assert middle.kept and middle.clean_text == f"{story} {rest}"
    assert last.kept and last.clean_text == story + " " and last.removed_chars == len(notice)
    assert whole.kept and whole.clean_text == endless
    assert quality.line_fault(f"{notice} It was last changed in May.") == "boilerplate"


def test_menus_word_lists_and_capitals_go():
    menu = "Home\nAbout us\n\nLatest News\nSport\nContact\nLogin"
    words = " ".join(f"shoes{i}" for i in range(25))
    capitals = "BUY OUR VERY CHEAP NEW SHOES AND BOOTS IN THIS SHOP TODAY."
    short_lines = "\n".join(f"cheap boots number{i} and shoes" for i in range(10))
    for junk in (menu, words, capitals, short_lines):
        kept, _ = quality.clean(f"{prose(30)}\n{junk}\nThen {prose(31)}")
        assert kept.split() == f"{prose(30)} Then {prose(31)}".split()


def test_clean_lines_of_other_scripts_and_wrapped_lines_stay():
    urdu = "یہ ایک سادہ اور صاف جملہ ہے جو کئی بار نہیں دہرایا گیا۔ "
    wrapped = " ".join(f"word{i}" for i in range(22)) + "\nand so the sentence ends here."
    for text in (urdu + " ".join(f"لفظ{i}" for i in range(40)), "ประโยค " + " ".join(f"คำ{i}" for i in range(45)),
                 wrapped, "THE DECLINE AND FALL OF THE EMPIRE", "A title\nA second title\n" + prose(30)):
        assert quality.clean(text) == (text, 0)


def test_other_columns_pass_through(spark):
    rows = spark.createDataFrame([(1, prose(30), "old", None)], "id long, text string, quality string, kept string")
    got = quality.judge(rows)
    assert got.columns == ["id", "text", "kept", "quality"]
    assert got.first().quality.kept
    assert quality.judge(rows.limit(0)).count() == 0
