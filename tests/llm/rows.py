"""Documents made up for the tests, odd ones among them.  Names, numbers and secrets are invented."""

ODD_TEXTS = [
    None, "", " ", "\n\n\t ", "a", "a a", "one two", "▁ ▁▁x", "\x01\x02 a@b.example \x01", "\x1c\x1d a\x85b　c",
    "<|endoftext|> hi<|endoftext|>", "日本語 テスト", "👩‍👩‍👧 ok é", "\r\n\r\n  a", "x" * 30000, "7 " * 9000, "1" * 30000,
    "it's we'll 12 ½ 3²   end  ", "a b c d e f g h " * 40, "!!! ### $$$ %%%", "ÀÉ ÀÉ àé",
]


def documents(spark, texts, **columns):
    """A table of documents numbered from 0, with columns whose names clash with results."""
    rows = [(i, t, "en", "s", len(t or ""), -1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "n_words int, fingerprint string")


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}
