"""Labelled examples from which the personal-data model learns.

Each example is a short text with one candidate: a value written in one of several
formats, between words that may hint at its meaning. All values and texts are made up.
"""

from __future__ import annotations

import random

HINTS = {
    "card": ["card", "credit card", "visa", "karte", "tarjeta", "carte", "paid with", "account"],
    "phone": ["call", "tel", "phone", "mobile", "fax", "telefon", "whatsapp"],
    "ip": ["ip", "address", "host", "server", "login from"],
    "other": ["order", "invoice", "ref", "id", "isbn", "serial", "version", "timestamp", "tracking", "ticket", "part no"],
}
FILLER = "the of and it was then there with for a on to by er sie und von la que los des une".split()


def card_number(body: str, right: bool = True) -> str:
    """``body`` with a check digit that makes the whole number valid, or one that does not."""
    doubled = "0246813579"
    total = sum(int(doubled[int(c)] if i % 2 == 0 else c) for i, c in enumerate(reversed(body)))
    return body + str((-total + (not right)) % 10)


def labelled_spans(count: int = 4000, seed: int = 23) -> list[tuple[int, str, str, float]]:
    """Rows ``(id, text, kind, label)``; ``label`` is 1 if the candidate in ``text`` is personal data of that ``kind``."""
    rng = random.Random(seed)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    words = lambda: " ".join(rng.choices(FILLER, k=rng.randint(1, 5)))
    grouped = lambda d, sep: sep.join(d[i : i + 4] for i in range(0, len(d), 4))

    def address() -> str:
        """A version 6 address, or one of version 4 that is written so that no link is made of it."""
        parts = [f"{rng.randrange(1 << 16):x}" for _ in range(8)]
        gap = rng.randint(1, 6)
        dots = rng.choice([("[.]",) * 3, (".", ".", "[.]"), ("(.)",) * 3, ("[dot]",) * 3, (" [dot] ",) * 3])
        four = "".join(f"{rng.randrange(256)}{dot}" for dot in (*dots, ""))
        return rng.choice([":".join(parts), f"{':'.join(parts[:gap])}::{parts[7]}", f"fe80::{':'.join(parts[:4])}", f"::{parts[0]}", four, four])

    def no_address() -> str:
        """A time, a ratio, a hardware address, or numbers too large for an address."""
        pair = lambda: f"{rng.randrange(60):02}"
        return rng.choice([
            f"{pair()}:{pair()}:{pair()}", f"{pair()}:{pair()}:{pair()}:{pair()}", ":".join(f"{rng.randrange(256):02x}" for _ in range(6)),
            f"{rng.randint(1, 9)}:{rng.randint(1, 9)}:{rng.randint(1, 9)}", "[.]".join(str(rng.randint(256, 999)) for _ in range(4)),
        ])

    def example() -> tuple[str, str, str]:
        """Meaning, value and text before it."""
        kind = rng.choice(["card", "card", "phone", "phone", "other", "other", "other", "email", "ip"])
        hint = rng.choice([*HINTS.get(kind, ["mail", "write to"]), "", "", ""])
        before = f"{words()} {hint}{rng.choice(['', ':', ''])} "
        if kind == "card":
            number = card_number(digits(15))
            return kind, rng.choice([number, grouped(number, " "), grouped(number, "."), grouped(number, "/"), grouped(number, "  ")]), before
        if kind == "phone":
            a, b, c = digits(3), digits(3), digits(4)
            forms = [f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"0{a} {b} {c}", f"00{digits(2)} {a} {b} {c}"]
            local = [f"{b}-{c}", f"{b} {c}", f"{b}.{c}", f"{digits(4)} {c}", f"{digits(4)}-{c}", f"{b}{c}"]
            if rng.random() < 0.4:  # without an area code, only a word before it tells some of them from other numbers
                return kind, rng.choice(local), f"{words()} {rng.choice(HINTS['phone'])}{rng.choice(['', ':'])} "
            return kind, rng.choice(forms), before
        if kind == "ip":
            return kind, address(), before
        if kind == "email":
            name, host = "".join(rng.choices("abcdefgh.", k=6)).strip(".") or "a", rng.choice(["mail", "host-4", "example"])
            at, dot = rng.choice([("(at)", "."), ("[at]", "[dot]"), (" (at) ", " (dot) "), (" @ ", ".")])
            return kind, f"{name}{at}{host}{dot}com", before
        stamp = f"20{digits(2)}{rng.randint(1, 12):02}{rng.randint(1, 28):02}{digits(6)}"
        forms = [
            (stamp, before), (digits(rng.choice([9, 10, 11, 12, 13, 18])), before), (f"{digits(9)}", f"{before}#"), (card_number(digits(15), False), before),
            (grouped(card_number(digits(15), False), " "), before), (digits(16), f"{before}{rng.choice(HINTS['other'])} "), (f"{digits(3)}.{digits(8)}", before), (f"97{digits(1)}-{digits(1)}-{digits(4)}-{digits(4)}-{digits(1)}", before),
            (f"20{digits(2)}-0{rng.randint(1, 9)}-1{digits(1)} 1{digits(1)}.{digits(2)}", before), (f"{digits(10)}", f"{before}$"),
            (f"{digits(4)} {digits(3)} {digits(2)} {digits(4)}", f"{before}{rng.choice(['sum', 'table', 'rows'])} "),
        ]
        short = [
            digits(7), digits(8), f"{rng.randint(1800, 2030)}-{rng.randint(1800, 2030)}", f"20{digits(2)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}",
            f"{rng.randint(1, 28):02}.{rng.randint(1, 12):02}.20{digits(2)}", f"{rng.randint(1, 99)} {digits(3)} {digits(3)}", f"{digits(3)}-{digits(4)}", f"{digits(4)} {digits(4)}",
        ]
        forms += [(value, f"{before}{rng.choice(['', rng.choice(HINTS['other']) + ' '])}") for value in short]
        value, before = rng.choice(forms)
        return kind, value, before

    rows = []
    for i in range(count):
        kind, value, before = example()
        text = f"{before}{value}{rng.choice([' ', ' ', '. ', ', ', '\n'])}{words()}"
        for asked in (kind,) if kind in ("email", "ip") else ("card", "phone"):
            rows.append((i, text, asked, float(asked == kind)))
        if kind == "email" and rng.random() < 0.6:  # words around a stray sign are no address
            rows.append((count + i, f"{words()} {rng.choice(['look', 'meet'])} @ {rng.choice(FILLER)}.{rng.choice(FILLER)} {words()}", "email", 0.0))
        if kind == "ip":
            rows.append((count + i, f"{words()} {rng.choice(['at', 'from', 'ratio', *HINTS['ip']])} {no_address()} {words()}", "ip", 0.0))
    return rows
