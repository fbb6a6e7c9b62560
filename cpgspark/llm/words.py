"""Words of a text as bytes."""

#: A-Z count as a-z; every ASCII character but letters and digits parts words; others are kept.
PLAIN = bytes(ord(chr(i).lower()) if i > 127 or chr(i).isalnum() else 32 for i in range(128)) + bytes(range(128, 256))


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(PLAIN).split()


def shingles(found: list[bytes], size: int = 5) -> set[bytes]:
    """All runs of ``size`` words; a shorter text is one run, no words give none."""
    return {b" ".join(found[at:at + size]) for at in range(max(1, len(found) - size + 1))} if found else set()
