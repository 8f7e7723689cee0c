"""Tests for model quality on held-out data and behaviour with insufficient training data."""

from collections import Counter, defaultdict
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.definitions import standalone_sql
from tallyhouse.learning import queries, recommendations
from tallyhouse.learning.categories import infer_categories
from tallyhouse.learning.clusters import BEHAVIOUR_FEATURES, cluster_customers
from tallyhouse.learning.forecasts import forecast_monthly_sales
from tallyhouse.learning.queries import DEFAULT_CUTOFF
from tallyhouse.learning.recommendations import RuleSettings, recommend_products
from tallyhouse.learning.repeat_purchases import repeat_purchase_scores
from tallyhouse.operators.skew import deal_by
from tallyhouse.plans.layers import open_sales
from tallyhouse.sources.schemas import CLEANED, GOLD
from tests.support import assert_rows, collect_rows, run_sql, make_star, table

ORDER_LINES_SCHEMA = CLEANED["crm_sales_details"]


class TestClusters:
    def test_finds_five_compact_clusters(self, spark, medium_folder):
        result = queries.customer_clusters(spark, medium_folder).toArrow()
        expected = run_sql(medium_folder, standalone_sql("customer_behaviour"))
        assert_rows(result.drop_columns("cluster_id"), expected)

        features = np.log1p(result.select(BEHAVIOUR_FEATURES).to_pandas().to_numpy())
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        labels = result["cluster_id"].to_numpy()
        assert set(labels) == set(range(5))
        centroids = np.array(
            [features[labels == cluster].mean(axis=0) for cluster in range(5)]
        )
        sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (sq_distances.argmin(axis=1) == labels).mean() > 0.98
        assert (
            sq_distances[np.arange(len(labels)), labels].sum()
            < 0.35 * (features**2).sum()
        )

    @pytest.mark.parametrize("other_orders", [0, 9])
    def test_fewer_distinct_customers_than_clusters(self, spark, other_orders):
        rows = [(-1, 0, None), (0, 0, -5), (0, other_orders, 0)]
        clustered = collect_rows(
            cluster_customers(
                table(spark, dict.fromkeys(BEHAVIOUR_FEATURES, "int"), rows)
            )
        )
        assert sorted(row[:3] for row in clustered) == [
            (0, 0, 0),
            (0, 0, 0),
            (0, other_orders, 0),
        ]
        assert (
            len({row[3] for row in clustered})
            == len(set(clustered))
            == 1 + bool(other_orders)
        )


@pytest.fixture(scope="module")
def scores(spark, medium_folder):
    return queries.repeat_purchase_scores(spark, medium_folder).toArrow()


class TestRepeatPurchases:
    def test_scores_beat_recency_baseline_and_are_calibrated(
        self, scores, medium_folder
    ):
        assert_rows(
            scores.drop_columns("score"),
            run_sql(medium_folder, standalone_sql("repeat_purchases")),
        )
        pdf = scores.to_pandas()
        reordered = pdf.ordered_again
        assert pdf.score.between(0, 1).all()
        assert (
            pdf.score.rank()[reordered].mean()
            > pdf.last_order_date.rank()[reordered].mean()
        )
        assert pdf.score.mean() == pytest.approx(reordered.mean(), abs=0.03)

    def test_post_cutoff_orders_do_not_leak_into_scores(
        self, spark, medium_folder, scores
    ):
        pre_cutoff_df = open_sales(spark, medium_folder).where(
            col("sls_order_dt") < DEFAULT_CUTOFF
        )
        actual_df = repeat_purchase_scores(pre_cutoff_df, DEFAULT_CUTOFF).select(
            "customer_id", "score"
        )
        expected = dict(collect_rows(scores.select(["customer_id", "score"])))
        assert dict(collect_rows(actual_df)) == pytest.approx(expected, abs=1e-7)

    def test_score_defaults_to_half_without_training_history(self, spark):
        lines = [
            {"sls_cust_id": 1, "sls_order_dt": date(2025, 6, 30)},
            {"sls_cust_id": 2},
            {},
        ]
        scores_df = repeat_purchase_scores(
            table(spark, ORDER_LINES_SCHEMA, lines), DEFAULT_CUTOFF
        )
        assert_rows(scores_df, [(1, date(2025, 6, 30), False, 0.5)])

    def test_identical_histories_are_scored_at_base_rate(self, spark):
        lines = [{"sls_cust_id": n, "sls_order_dt": date(2024, 5, 5)} for n in range(4)]
        lines.append({"sls_cust_id": 0, "sls_order_dt": date(2025, 5, 5)})
        scores_df = repeat_purchase_scores(
            table(spark, ORDER_LINES_SCHEMA, lines), DEFAULT_CUTOFF
        )
        assert [row[-1] for row in collect_rows(scores_df)] == pytest.approx(
            [0.25] * 4, abs=0.01
        )


class TestForecast:
    def test_forecast_beats_seasonal_naive_baseline(self, spark, medium_folder):
        pdf = (
            queries.category_sales_forecast(spark, medium_folder).toArrow().to_pandas()
        )
        assert set(pdf.groupby("product_categories").size()) == {12}
        forecast_error, naive_error = (
            (pdf[prediction_col] - pdf.actual_sales).abs().sum()
            for prediction_col in ("forecast_sales", "last_year_sales")
        )
        assert forecast_error < 0.8 * naive_error

    def test_extrapolates_trend_and_seasonality_without_leaking_actuals(self, spark):
        sales = [
            (1, 2023, 7, 100),
            (1, 2024, 7, 150),
            (1, 2025, 1, 999),
            (2, 2024, 1, -5),
            (3, 2025, 1, 1),
        ]
        star = make_star(
            spark,
            [
                {"product_key": k, "order_date": date(y, m, 9), "sales_amount": a}
                for k, y, m, a in sales
            ],
            products=[
                {"product_key": key, "product_categories": category}
                for key, category in enumerate(["summer", "refunded", "new"], start=1)
            ],
        )
        expected = {
            (category, date(2025, m, 1)): (0, 0, 0.0)
            for category in ("summer", "refunded")
            for m in range(1, 13)
        }
        expected["summer", date(2025, 7, 1)] = (0, 150, 225.0)
        expected["summer", date(2025, 1, 1)] = (999, 0, 0.0)
        expected["refunded", date(2025, 1, 1)] = (0, -5, 0.0)
        forecast_df = forecast_monthly_sales(star, "product_categories", 2025)
        assert_rows(forecast_df, [(*key, *values) for key, values in expected.items()])

    def test_ignores_outlier_but_preserves_seasonal_peak(self, spark):
        amounts = {
            (y, m): 900 if m == 12 else 100
            for y in range(2021, 2025)
            for m in range(1, 13)
        }
        amounts[2024, 3] = 50_000
        lines = [
            {"order_date": date(*month, 1), "sales_amount": a}
            for month, a in amounts.items()
        ]
        star = make_star(spark, lines).derive(shop=lit("all"))
        forecast_df = forecast_monthly_sales(star, "shop", 2025)
        by_month = dict(
            collect_rows(forecast_df.select(F.month("order_month"), "forecast_sales"))
        )
        assert by_month[3] < 150
        assert by_month[12] == pytest.approx(900, rel=0.1)

    def test_extrapolates_exponential_growth(self, spark):
        sales = [
            (date(2021 + n, m, 1), m * 3**n) for n in range(4) for m in range(1, 13)
        ]
        lines = [
            {"order_date": day, "sales_amount": a}
            for day, a in [*sales, (date(1021, 1, 1), 5)]
        ]
        forecast_df = forecast_monthly_sales(
            make_star(spark, lines).derive(shop=lit(1)), "shop", 2025
        )
        monthly_df = forecast_df.select(F.month("order_month"), "forecast_sales")
        assert_rows(monthly_df, [(m, m * 81) for m in range(1, 13)])


def make_order_lines(orders):
    return [
        {
            "sls_ord_num": str(order_number),
            "sls_cust_id": customer,
            "sls_prd_key": product,
            "sls_order_dt": date(2025, 1, 1),
        }
        for order_number, (customer, products) in enumerate(orders)
        for product in products
    ]


class TestRecommendations:
    def test_recommendations_are_unpurchased_personalized_and_competitive_with_best_sellers(
        self, spark, medium_folder
    ):
        history = defaultdict(set)
        holdout = defaultdict(set)
        purchases = run_sql(medium_folder, standalone_sql("purchases_around_cutoff"))
        for customer, product, before_cutoff in collect_rows(purchases):
            (history if before_cutoff else holdout)[customer].add(product)
        buyer_counts = Counter(
            product for products in history.values() for product in products
        )
        by_popularity = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
        best_sellers = {
            c: [p for p in by_popularity if p not in purchased][:10]
            for c, purchased in history.items()
        }

        recs = defaultdict(list)
        scores = defaultdict(list)
        recs_df = queries.product_recommendations(spark, medium_folder)
        for customer, rank, product, score in sorted(collect_rows(recs_df)):
            recs[customer].append(product)
            scores[customer].append(score)
            assert rank == len(recs[customer])

        def count_hits(predicted):
            return sum(
                len(holdout[customer].intersection(predicted[customer]))
                for customer in history
            )

        assert recs.keys() <= history.keys()
        for customer, purchased in history.items():
            assert len(buyer_counts.keys() & set(recs[customer]) - purchased) == len(
                best_sellers[customer]
            )
            assert scores[customer] == sorted(scores[customer], reverse=True)
        assert count_hits(recs) >= 0.95 * count_hits(best_sellers)
        assert sum(recs[c] != best_sellers[c] for c in history) > len(history) / 2

    def test_recommendations_match_brute_force_scoring(self, large_scale):
        rng, settings = Random(5), RuleSettings()
        orders = [
            (rng.randrange(60), set(rng.choices("AAABBCDEFGHIJ", k=3)))
            for _ in range(90)
        ]
        history = defaultdict(set)
        for customer, products in orders:
            history[customer] |= products
        buyer_counts = Counter(
            product for products in history.values() for product in products
        )

        def rule_confidence(antecedent, consequent):
            pair_count = sum(
                {antecedent, consequent} <= products for _, products in orders
            )
            confidence = pair_count / (
                sum(antecedent in products for _, products in orders)
                + settings.prior_orders
            )
            return (
                round(confidence, 7)
                if pair_count >= 3 and confidence >= settings.min_confidence
                else 0
            )

        expected = {}
        for customer, purchased in history.items():
            scores = Counter()
            for product in sorted(buyer_counts.keys() - purchased):
                affinity = sum(
                    rule_confidence(antecedent, product) for antecedent in purchased
                ) / len(purchased)
                scores[customer, product] = round(
                    buyer_counts[product] / len(history) + affinity, 9
                )
            expected.update(scores.most_common(2))
        recs_df = recommend_products(
            table(large_scale, ORDER_LINES_SCHEMA, make_order_lines(orders)),
            DEFAULT_CUTOFF,
            n=2,
        )
        assert {
            (c, product): s for c, _, product, s in collect_rows(recs_df)
        } == pytest.approx(expected)

    def test_co_purchase_outranks_popularity_and_results_are_not_padded(self, spark):
        orders = [(n, ["tent", "pegs "]) for n in (1, 2, 3)] + [
            (n, ["map"]) for n in (3, 4, 5, 6)
        ]
        lines = make_order_lines([*orders, (7, ["Tent", "tent", None])])
        lines.append(
            {"sls_cust_id": 7, "sls_prd_key": "later", "sls_order_dt": DEFAULT_CUTOFF}
        )
        recs_df = recommend_products(
            table(spark, ORDER_LINES_SCHEMA, lines), DEFAULT_CUTOFF
        )
        assert_rows(
            recs_df.where("customer_id IN (3, 7)").drop("score"),
            [(7, 1, "PEGS"), (7, 2, "MAP")],
        )

    def test_falls_back_to_next_purchases_when_no_rule_matches(self, spark):
        orders = [(1, "A"), (1, "Y"), (2, "B"), (2, "C"), (3, "A")]
        recs_df = recommend_products(
            table(spark, ORDER_LINES_SCHEMA, make_order_lines(orders)),
            DEFAULT_CUTOFF,
            n=1,
        )
        assert_rows(recs_df.where("customer_id = 3").select("product_number"), [("Y",)])

    def test_next_purchase_candidates_outside_top_n_are_pruned_before_shuffle(
        self, spark, monkeypatch
    ):
        row_counts = []

        def spy_deal_by(df, *args):
            row_counts.append(df.count())
            return deal_by(df, *args)

        monkeypatch.setattr(recommendations, "deal_by", spy_deal_by)
        orders = [(n, [product]) for n in range(100) for product in ("A", f"RARE{n}")]
        orders += [(n, "BC"[n % 2]) for n in range(100, 200)]
        recs_df = recommend_products(
            table(spark, ORDER_LINES_SCHEMA, make_order_lines(orders)),
            DEFAULT_CUTOFF,
            n=1,
        )
        expected = [
            (n, 1, "B", 0.25) if n < 100 else (n, 1, "A", 0.5) for n in range(200)
        ]
        assert_rows(recs_df, expected)
        assert max(row_counts) == len(orders) + len(expected)


class TestCategories:
    def test_held_out_accuracy_exceeds_threshold(self, spark, medium_folder):
        pdf = queries.infer_product_category(spark, medium_folder).toArrow().to_pandas()
        test, train = (pdf[pdf.data_split == split] for split in ("test", "train"))
        assert set(pdf.predicted_category) <= set(train.product_categories)
        assert (test.predicted_category == test.product_categories).mean() > 0.75

    def test_inference_ignores_held_out_labels_and_is_case_insensitive(self, spark):
        rows = [
            (1, "Big Tent", "Camp"),
            (2, "Big Kayak", ""),
            (5, "KAYAK", "Secret"),
            (6, "tent", None),
        ]
        products = [
            {"product_key": key, "product_name": name, "product_categories": category}
            for key, name, category in rows
        ]
        predictions_df = infer_categories(table(spark, GOLD["dim_products"], products))
        assert_rows(
            predictions_df.drop("product_categories"),
            [
                (1, "train", "Camp"),
                (2, "train", ""),
                (5, "test", ""),
                (6, "unlabelled", "Camp"),
            ],
        )

    def test_prediction_is_null_without_training_rows(self, spark):
        products_df = table(spark, GOLD["dim_products"], [{"product_key": 1}])
        assert_rows(infer_categories(products_df), [(1, None, "unlabelled", None)])
