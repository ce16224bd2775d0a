import numpy as np

from fareline.llm.hashing import bucket_of, pack_numbers, pack_sorted, unpack_numbers, unpack_sorted


def test_sorted_hashes_take_less_than_five_bytes():
    hashes = np.sort(np.random.default_rng(1).integers(0, 2**64, 1 << 20, dtype=np.uint64))
    size = 0
    for bucket in np.split(hashes, np.searchsorted(bucket_of(hashes, 32), np.arange(1, 32))):
        packed = pack_sorted(bucket)
        size += len(packed)
        assert np.array_equal(unpack_sorted(packed), bucket >> np.uint64(12))
    assert size < 5 * len(hashes)


def test_hashes_that_share_their_low_bits_stay_apart():
    hashes = np.array([5, 5 + (1 << 41), 5 + (1 << 63)], np.uint64)
    assert len(set(unpack_sorted(pack_sorted(hashes)).tolist())) == 3


def test_numbers_come_back():
    for numbers in ([], [0], [1, 1, 2**63, 7, 300], [1] * 1000):
        for noisy in (0, 3):
            assert unpack_numbers(pack_numbers(np.array(numbers, np.uint64), noisy), noisy).tolist() == numbers
    assert len(pack_numbers(np.ones(1000, np.int64))) < 100
