import random

import numpy as np

from tenure.llm.suffixes import common_prefixes, suffix_array


def test_equals_sorting_all_suffixes():
    rng = random.Random(1)
    texts = [b"", b"a", b"aaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", b"mississippi", b"ab" * 50, bytes(range(255)), bytes(range(255))[::-1]]
    texts += [bytes(rng.choice(b"ab\xffz"[: rng.randrange(1, 5)]) for _ in range(rng.randrange(400))) for _ in range(150)]
    words = [bytes(rng.choice(b"etaoin") for _ in range(5)) for _ in range(40)]
    texts += [b" ".join(rng.choice(words) for _ in range(600)) for _ in range(5)]
    for text in texts:
        data = np.frombuffer(text, np.uint8)
        array = suffix_array(np.append(data.astype(np.int64) + 1, 0))
        assert array[0] == len(text)
        order = sorted(range(len(text)), key=lambda i: text[i:])
        assert array[1:].tolist() == order
        shared = common_prefixes(data, array[1:])
        for at, (i, j) in enumerate(zip(order, order[1:]), 1):
            assert text[i : i + shared[at]] == text[j : j + shared[at]]
            assert text[i + shared[at] : i + shared[at] + 1] != text[j + shared[at] : j + shared[at] + 1]
