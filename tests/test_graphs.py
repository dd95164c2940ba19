import random
from itertools import pairwise

import pytest
from roomair.operators import graphs
from roomair.plans import calibration
from tests.builders import utc_time, deployment, device, make_reading, make_uuid, values


def test_connected_components_of_long_shuffled_chain_and_star(spark):
    chain = random.Random(3).sample(range(100, 300), 200)
    edges = [*pairwise(chain), *((50, leaf) for leaf in range(10, 40)), (7, 7)]
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    expected_star = [(node, 10) for node in [*range(11, 40), 50]]
    assert values(components_df, "node", "component") == expected_star + [
        (node, 100) for node in range(101, 300)
    ]


def test_selects_nearest_source_and_breaks_ties_by_lowest_id(spark):
    hubs = [[1, 2], [2, 3], [3, 4, 6], [4, 5], [6, 7], [8, 9]]
    memberships = [(node, hub) for hub, nodes in enumerate(hubs) for node in nodes]
    result_df = graphs.nearest_sources(
        spark.createDataFrame(memberships, "node long, hub long"),
        spark.createDataFrame([(5,), (1,), (20,)]),
    )
    expected = [
        (1, 0, 1),
        (2, 1, 1),
        (3, 2, 1),
        (4, 1, 5),
        (5, 0, 5),
        (6, 2, 5),
        (7, 3, 5),
        (20, 0, 20),
    ]
    assert values(result_df, "node", "hops", "source") == expected


def test_sensors_with_non_overlapping_deployments_are_not_neighbours(spark, dataset):
    room = {"site": "Hall", "room": "1"}
    data_dir = dataset(
        devices=[device(1, tags=["reference"]), device(2), device(3), device(4)],
        deployments=[
            deployment(1, "2021-07-01", "2021-07-10", **room),
            deployment(2, "2021-07-09", "2021-07-20", **room),
            deployment(3, "2021-07-10", "2021-07-20", **room),
            deployment(4, "2021-07-20", None, **room),
            deployment(9, "2021-07-01", None, **room),
        ],
    )
    chains_df = calibration.calibration_chains(spark, data_dir)
    assert values(chains_df, "device_id", "hops") == [
        (make_uuid(1), 0),
        (make_uuid(2), 1),
        (make_uuid(3), 2),
        (make_uuid(4), None),
    ]


@pytest.fixture
def biased_room(dataset):
    """Build a dataset of seven sensors in one room, each with a CO2 bias of ten times its device number."""
    device_nums = range(1, 8)
    return dataset(
        devices=map(device, device_nums),
        deployments=[
            deployment(device_num, site="Hall", room="1") for device_num in device_nums
        ],
        clean_readings=[
            make_reading(
                device_num,
                utc_time("10:00", minutes=2 * step + device_num % 2),
                500 + step**2 + 10 * device_num,
            )
            for device_num in device_nums
            for step in range(30)
        ],
    )


def test_offsets_recover_known_biases(spark, biased_room):
    offsets = values(calibration.sensor_offsets(spark, biased_room), "co2_offset")
    assert offsets == pytest.approx([-30, -20, -10, 0, 10, 20, 30], abs=0.01)
