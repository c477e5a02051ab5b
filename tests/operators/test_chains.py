from random import Random

from rowferry.operators.chains import follow_links
from tests.builders import create_df
from tests.comparing import collect_sorted


def follow_chain(links: dict[int, int], node: int) -> list[int] | None:
    path = [links[node]]
    while path[-1] in links and len(path) <= len(links):
        path.append(links[path[-1]])
    return None if path[-1] in links else path


def test_long_chains_stars_and_cycles_match_reference_traversal(spark):
    rng = Random(5)
    chain = {node: node - 1 for node in range(1, 300)}
    star = dict.fromkeys(range(1000, 1300), 17)
    cycle_with_tail = {node: node + 1 for node in range(2000, 2100)} | {
        2100: 2030,
        2500: 2500,
    }
    links = (
        chain
        | star
        | cycle_with_tail
        | {node: rng.randrange(3000, 3210) for node in range(3000, 3200)}
    )

    traversals = follow_links(
        create_df(spark, "node INT, target INT", links.items()), with_path=True
    )

    paths = {node: follow_chain(links, node) for node in sorted(links)}
    terminating_paths = [
        (node, path[-1], len(path), path) for node, path in paths.items() if path
    ]
    assert (
        collect_sorted(traversals.filter("ends"), "node", "last", "hops", "path")
        == terminating_paths
    )
    assert collect_sorted(traversals.filter("NOT ends"), "node") == [
        (node,) for node, path in paths.items() if path is None
    ]


def test_traversal_does_not_cross_scopes(spark):
    links = create_df(
        spark, "sink STRING, node INT, target INT", [("a", 1, 2), ("b", 2, 3)]
    )
    assert collect_sorted(follow_links(links, ["sink"]), "sink", "last", "hops") == [
        ("a", 2, 1),
        ("b", 3, 1),
    ]
