"""Brute-force reference implementations of the library's algorithms."""

from bisect import bisect_left, bisect_right
from collections.abc import Hashable, Iterable, Sequence


def edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        current_row = [i]
        for j, right_char in enumerate(right):
            current_row.append(
                min(
                    current_row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def merge_overlapping_sets(groups: Iterable[Iterable[Hashable]]) -> set[frozenset]:
    """Merge overlapping groups into disjoint sets."""
    set_by_member = {}
    for group in groups:
        merged = frozenset().union(
            *(set_by_member.get(member, {member}) for member in group)
        )
        set_by_member |= dict.fromkeys(merged, merged)
    return set(set_by_member.values())


def group_members_by_label(member_labels: Iterable[tuple]) -> set[frozenset]:
    groups = {}
    for member, label in member_labels:
        groups.setdefault(label, set()).add(member)
    return set(map(frozenset, groups.values()))


def area_under_roc(labels: Sequence[int], scores: Sequence[float]) -> float:
    negatives = sorted(
        score for label, score in zip(labels, scores, strict=True) if not label
    )
    positives = [score for label, score in zip(labels, scores, strict=True) if label]
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / len(positives) / len(negatives)
