"""Texts with odd contents for the tests of corpus operators."""

#: Texts made up for these tests: empty, blank, repeated, unusual white space, other scripts.
ODD_TEXTS = [
    None, "", " ", "\n", "  two  spaces ", " lead", "trail ", "a\n b\t c", "It's the dogs' day, isn't it?",
    "ÀÉ Ünïcode naïve", "Ωμέγα и кириллица", "日本語のテキスト。", "x y z", "1234 5,678.90", "!!! ... ,,, a!b",
    "İstanbul ǅ ﬁ é", "<|endoftext|> is text", "👩‍👩‍👧 emoji", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 60,
    "the same text", "the same text", "The Same Text", "word " * 3000, "tab\tand\r\nreturn",
]
