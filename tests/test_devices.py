"""Test connected components of linked customers and device user inference against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import chain

import pytest

from stridelake.analytics import devices
from stridelake.analytics.devices import infer_device_users
from stridelake.feeds import ACCELEROMETER, CUSTOMER, STEP_TRAINER
from stridelake.operators.components import connected_components
from stridelake.operators.joins import pair_on
from tests.support import assert_same_rows, make_customer, make_df


@pytest.mark.parametrize("links_per_block", [1, 7, 1000])
def test_connected_components_of_path_star_and_cycle_graphs(spark, links_per_block):
    nodes = [f"n{i}" for i in range(90)]
    random.Random(3).shuffle(nodes)
    path = nodes[:40]
    star = nodes[40:80]
    cycle = nodes[80:]
    edges = [
        *zip(path, path[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    actual_df = connected_components(
        make_df(spark, "a string, b string", edges * 2), links_per_block
    )
    assert_same_rows(
        actual_df,
        [
            (node, min(component))
            for component in (path, star, cycle)
            for node in component
            if node != min(component)
        ],
    )


@pytest.mark.parametrize("crowd", [0, 4, 1000])
def test_inferred_users_are_independent_of_hot_timestamp_threshold(spark, crowd):
    rng = random.Random(8)

    def sample_timestamps() -> set[int]:
        return {
            *rng.sample(range(4), rng.randint(0, 3)),
            *rng.sample(range(4, 40), rng.randint(0, 3)),
        }

    times_by_user = {f"user-{i}": sample_timestamps() for i in range(25)}
    times_by_serial = {f"serial-{i}": sample_timestamps() for i in range(25)}
    expected = []
    for serial, times in times_by_serial.items():
        user = min(
            times_by_user, key=lambda user: (-len(times_by_user[user] & times), user)
        )
        if times_by_user[user] & times:
            expected.append(
                (
                    serial,
                    user,
                    len(times_by_user[user] & times),
                    len(times),
                    serial == "serial-1",
                )
            )

    actual_df = infer_device_users(
        make_df(
            spark,
            STEP_TRAINER,
            [
                (time, serial, 1)
                for serial, times in times_by_serial.items()
                for time in times
            ]
            * 2,
        ),
        make_df(
            spark,
            ACCELEROMETER,
            [
                (user, time, 0, 0, 1)
                for user, times in times_by_user.items()
                for time in times
            ]
            * 2,
        ),
        make_df(
            spark,
            CUSTOMER,
            [make_customer(user, "serial-1", consent=None) for user in times_by_user],
        ),
        crowd,
    )
    assert_same_rows(actual_df, expected)


def test_prunes_join_pairs_for_hot_timestamps_with_differing_users(spark, monkeypatch):
    rng, join_row_counts = random.Random(9), []
    times_by_user = {i: rng.sample(range(200), 50) for i in range(240)}
    naive_join_row_count = sum(
        count**2 for count in Counter(chain(*times_by_user.values())).values()
    )

    def spy_pair_on(*args):
        join_row_counts.append(pair_on(*args).count())
        return pair_on(*args)

    monkeypatch.setattr(devices, "pair_on", spy_pair_on)
    actual_df = infer_device_users(
        make_df(
            spark,
            STEP_TRAINER,
            [
                (time, f"s{n}", 1)
                for n, times in times_by_user.items()
                for time in times
            ],
        ),
        make_df(
            spark,
            ACCELEROMETER,
            [
                (f"u{n}", time, 0, 0, 1)
                for n, times in times_by_user.items()
                for time in times
            ],
        ),
        make_df(
            spark,
            CUSTOMER,
            [
                make_customer(f"u{n}", f"s{n}" if n % 2 else "placeholder")
                for n in times_by_user
            ],
        ),
    )
    assert_same_rows(
        actual_df, [(f"s{n}", f"u{n}", 50, 50, n % 2 == 1) for n in times_by_user]
    )
    assert sum(join_row_counts) < naive_join_row_count / 3
