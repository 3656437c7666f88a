"""Tests for route template learning on synthetic paths with known routes and on the stored dataset."""

import random

import pytest
from pyspark.sql.functions import array_repeat, explode

from logpulse.learning.route_templates import (
    generalise_routes,
    learn_templates,
    template_report,
)
from logpulse.plans import performance
from tests.comparison import sorted_rows
from tests.samples import create_df


def generate_paths_by_route() -> dict[str, list]:
    rng = random.Random(9)

    def random_word():
        return "".join(rng.choices("abcdefghé", k=8))

    topics = [random_word() for _ in range(30)]
    resources = [random_word() for _ in range(40)]
    return {
        "/v2/topics/{var}": [
            f"/v2/topics/{rng.choice(topics)}?page=2" for _ in range(300)
        ],
        "/v2/topics/popular": ["/v2/topics/popular"] * 200,
        "/v2/users/{var}/albums/{var}": [
            f"/v2/users/{random_word()}/albums/{random_word()}" for _ in range(50)
        ],
        "/v2/users/{var}/posts/{id}": [
            f"/v2/users/{name}/posts/{number}" for name in topics for number in range(4)
        ],
        "/dump-{n}.tar": [f"/dump-{number}.tar" for number in range(40)],
        "-": [None],
        **{
            path: [path] * 20
            for path in (
                "/",
                "",
                "/v2/feed/home",
                "/v2/feed/next",
                "/v2/account/me",
                "/404.png",
            )
        },
        **{path: [path] * 500 for path in (f"/api/{random_word()}" for _ in range(10))},
        **{
            path: [path] * 10
            for path in (f"/admin/{name}/{random_word()}" for name in resources * 2)
        },
    }


@pytest.mark.parametrize("repeats", [1, 3, 100])
def test_templates_recover_the_routes_at_any_volume(
    repeats, spark, request, side_by_side
):
    paths_by_route = generate_paths_by_route()

    def run_case(repeats):
        paths_df = create_df(
            spark,
            "path string",
            [(path,) for paths in paths_by_route.values() for path in paths],
        )
        repeated_df = paths_df.select(
            explode(array_repeat("path", repeats)).alias("path")
        )
        return dict(
            sorted_rows(
                template_report(learn_templates(repeated_df)).select(
                    "template", "requests"
                )
            )
        )

    assert side_by_side(request.node, run_case) == {
        template: repeats * len(paths) for template, paths in paths_by_route.items()
    }


def generate_repository_path_counts(
    owner_ids: range, requests_per_path: int, repos_per_owner: int = 1
) -> list[tuple]:
    """Return (path, request count) pairs for synthetic repositories unique to each owner. Names contain no digits."""
    names = [
        str(owner_id).translate(str.maketrans("0123456789", "ghijklmnop"))
        for owner_id in owner_ids
    ]
    return [
        (f"/repos/{name}/{name}-{kind}", requests_per_path)
        for name in names
        for kind in ("app", "site")[:repos_per_owner]
    ]


def count_requests_by_template(spark, path_counts: list[tuple]) -> dict[str, int]:
    routes_df = generalise_routes(
        create_df(spark, "route string, requests bigint", path_counts)
    )
    return dict(sorted_rows(template_report(routes_df).select("template", "requests")))


@pytest.mark.parametrize("each", [1, 2])
def test_long_tail_of_owners_is_generalised_despite_high_traffic_owners(each, spark):
    path_counts = generate_repository_path_counts(
        range(60), 10, each
    ) + generate_repository_path_counts(range(60, 10_060), 1, each)
    template_counts = count_requests_by_template(spark, path_counts)
    assert len(template_counts) == 1
    assert template_counts == {"/repos/{var}/{var}": 10_600 * each}


@pytest.mark.parametrize("stray", ["/stray", "/repos/stray/path"])
@pytest.mark.parametrize("volume", [1, 8, 1_000])
def test_templates_are_stable_across_volumes_with_outlier_route(
    volume, stray, spark, request, side_by_side
):
    def run_case(volume, stray):
        return count_requests_by_template(
            spark, [*generate_repository_path_counts(range(60), volume), (stray, 1)]
        )

    template_counts = side_by_side(request.node, run_case)
    assert len(template_counts) <= 2
    assert (
        template_counts.keys() - {"/stray"} == {"/repos/{var}/{var}"}
        and sum(template_counts.values()) == 60 * volume + 1
    )


def test_frequent_resources_with_mistyped_siblings_stay_literal(spark):
    path_counts = generate_repository_path_counts(
        range(40), 100
    ) + generate_repository_path_counts(range(40, 140), 1)
    assert count_requests_by_template(spark, path_counts) == dict(path_counts)


def test_discovers_templates_from_stored_requests(spark, data_root):
    templates = [
        row[0]
        for row in sorted_rows(
            performance.route_template_discovery(spark, str(data_root / "sf0.1"))
        )
    ]
    generalised_templates = [
        template for template in templates if "{var}" in template or "{n}" in template
    ]
    assert len(templates) == 36
    assert generalised_templates == [
        "/dump-{n}.tar",
        "/old/{var}/setup.cgi",
        "/panel/{var}",
        "/v2/topics/{var}",
    ]


def test_few_templates_cover_nearly_all_api_requests_and_preserve_literal_segments(
    spark, data_root
):
    templates_df = performance.api_route_templates(spark, str(data_root / "sf0.1"))
    template_counts = dict(sorted_rows(templates_df.select("template", "requests")))
    frequent_templates = {
        template for template, requests in template_counts.items() if requests >= 50
    }
    assert len(frequent_templates) <= 50 and sum(
        map(template_counts.get, frequent_templates)
    ) >= 0.99 * sum(template_counts.values())
    assert {
        "/v3/people/me/shelves",
        "/v3/people/{var}/shelves/{var}/photos/{var}",
        "/v3/orders/open",
    } <= frequent_templates
    assert (
        sum(template.startswith("/v3/session/") for template in frequent_templates)
        == 10
    )
