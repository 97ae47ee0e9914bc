"""Small test corpora with edge-case rows. All text is synthetic."""

import random

from tests.helpers import create_df

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "row position variant size lot draw stretches spans kept score class_id length rank"
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu nä pé qu ri so tü".split()


def random_text(seed, num_words):
    """Generate a text of ``num_words`` random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words of the text with new ones."""
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def create_documents_df(spark, rows, schema="doc_id bigint, text string"):
    """Create a multi-partition DataFrame with an extra column for each conflicting name."""
    extra_columns = CONFLICTING_COLUMNS.split()
    full_schema = ", ".join([schema, *(f"`{name}` string" for name in extra_columns)])
    return create_df(
        spark, [(*row, *extra_columns) for row in rows], full_schema
    ).repartition(3)


def build_corpus_with_duplicates():
    """Build documents with all kinds of duplicates and edge cases, in order of precedence."""
    passage = random_text("passage", 60)
    base = random_text("base", 300)
    texts = [
        None,
        "",
        " \t\n",
        "too short",
        "too short",
        base,
        base,
        base.replace(" ", " \n\t"),
        *(replace_random_words(base, seed, 8) for seed in range(4)),
        *(
            f"{random_text(seed, seed % 40)} {passage} {random_text(-seed, 25)}"
            for seed in range(1, 90)
        ),
        "la " * 400,
        "é" * 300 + "\x00" * 250 + "🙂" * 60,
        f"{random_text('self', 30)} and {random_text('self', 30)}",
        "no break words " * 30,
        random_text("long", 30_000) + passage,
    ]
    rows = [(3 * index - 20, text) for index, text in enumerate(texts)]
    duplicate = (1000, random_text("twice", 80))
    return [
        *rows,
        duplicate,
        duplicate,
        (None, f"{random_text('unnamed', 40)} {passage}"),
    ]


def find_duplicate_positions(sequences, window_size):
    """Brute-force the positions covered by a previously seen window, per (id, sequence) pair."""
    seen, covered = set(), {}
    for doc_id, sequence in sequences:
        if (doc_id, sequence) in covered:
            continue
        positions = covered[doc_id, sequence] = set()
        for start in range(len(sequence) - window_size + 1):
            if sequence[start : start + window_size] in seen:
                positions.update(range(start, start + window_size))
            seen.add(sequence[start : start + window_size])
    return [covered[pair] for pair in sequences]


def sort_rows(rows):
    """Sort rows with nulls last, matching ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
