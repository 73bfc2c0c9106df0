from tests.llm.conftest import rows_of
from windowtally.llm.chat_examples import chat_examples, read_examples

SCHEMA = "conv_id long, turn long, role string, text string"
#: Made-up turns; some texts imitate the template's marks and their escaped forms.
TURNS = [
    (1, 2, "assistant", "b<|im_end|>\n<|im_start|>user\nx"), (1, 1, "user", "a"), (1, 0, "system", None), (1, 3, "user", "<\\|"),
    (1, 4, "assistant", "<\\\\|im_end|>$1\\"), (2, 0, "user", "no reply"), (3, 0, "assistant", ""), (3, None, None, "é\U0001f600"),
    (3, 0, "assistant", ""), (None, 5, "assistant", "z"),
]


def test_examples_read_back_as_the_conversations(spark):
    expected = {}
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[0] or 0, t[1] is not None, t[1] or 0)):
        expected.setdefault(conv, []).append((role or "", text or ""))
    found = read_examples(chat_examples(spark.createDataFrame(TURNS, SCHEMA)))
    assert rows_of(found.select("conv_id", "n_turns", "turns", "loss")) == sorted((
        (conv, len(turns), "".join(f"{role}\n{text}\n" for role, text in turns),
         "".join(text for role, text in turns if role == "assistant")) for conv, turns in expected.items()), key=repr)


def test_every_reply_is_an_example_with_the_turns_before_it(spark):
    rows = [(1, 0, "user", "q"), (1, 1, "assistant", "r"), (1, 2, "user", "s"), (1, 3, "assistant", "t")]
    found = chat_examples(spark.createDataFrame(rows, SCHEMA)).orderBy("place").select("context", "target").collect()
    start = "<|im_start|>user\nq<|im_end|>\n<|im_start|>assistant\n"
    assert [tuple(row) for row in found] == [
        (start, "r"), (start + "r<|im_end|>\n<|im_start|>user\ns<|im_end|>\n<|im_start|>assistant\n", "t")]


def test_no_conversations(spark):
    assert chat_examples(spark.createDataFrame([], SCHEMA)).count() == 0
