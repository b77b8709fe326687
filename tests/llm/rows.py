"""Small made-up texts, odd ones included, and plain word rules to compare operators with."""

import random
import re
import time
from pathlib import Path

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SYLLABLES = ["ka", "lo", "mi", "ré", "su", "Ta", "ne", "vo"]


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def edited(text, every, seed=0):
    words = text.split(" ")
    for k in range(seed, len(words), every):
        words[k] = f"edit{k}"
    return " ".join(words)


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(LOWER))


ODD = [None, "", "  \n\t ", "one", "two words", "é", "a\x00b", "😀 " * 5, "x" * 30_000]


def shuffle_files_left(spark, run):
    """Shuffle files that ``run`` leaves behind; Spark removes them in the background, so this waits up to ten seconds."""
    folders = [Path(d.getPath()) for d in spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()]
    files = lambda: {p.name for folder in folders for p in folder.glob("*/shuffle_*.data")}
    before = files()
    result = run()  # held, so that no garbage collection removes the files
    for _ in range(20):
        if not files() - before:
            break
        time.sleep(0.5)
    del result
    return files() - before
