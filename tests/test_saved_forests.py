"""Saved category forests give the votes they gave when fitted, also after the catalogue has grown."""

from pyspark.sql import functions as F

from nextbuy.plans.category import CategoryPredictor, save_forests, score_with_saved


def test_saved_forests_vote_as_fitted_and_ignore_later_targets(spark, data_root, tmp_path):
    p = CategoryPredictor.from_tables(spark, f"{data_root}/sf0.001")
    run = save_forests(p, str(tmp_path))
    fitted = {(r.target_id, r.userid, r.bags, r.votes, int(r.votes == r.bags)) for r in p.forest_votes().collect()}
    assert fitted and {tuple(r) for r in score_with_saved(p, str(tmp_path), run).collect()} == fitted

    # Predictions look up support first; they equal the unanimous votes filtered by it afterwards.
    agreed = {(user, target) for target, user, _, _, unanimous in fitted if unanimous}
    supported = {(r.userid, r.target_id) for r in p.support().collect()}
    assert agreed - supported and {tuple(r) for r in p.predictions().collect()} == agreed & supported

    # A made-up target that sorts before all others of its store would shift every place.
    new = p.views.filter("dates >= '2015-10-01'").limit(5).withColumns({"storeid": F.lit("2"), "catid_1": F.lit("!"), "catid_2": F.lit("!"), "target_id": F.lit("2.!.!"), "userid": F.lit("newcomer")})
    grown = CategoryPredictor(p.orders, p.views.unionByName(new))
    later = {tuple(r) for r in score_with_saved(grown, str(tmp_path), run).collect()}
    assert {r for r in later if r[1] != "newcomer"} == fitted
    assert {r[0] for r in later if r[1] == "newcomer"} == {t for t, *_ in fitted if t.startswith("2.")}
