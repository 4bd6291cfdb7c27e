"""Hubs and guessed destinations on small trips made up for the tests."""

import datetime as dt
import random

import numpy as np

from routelake.plans.network import central_places, predict_destinations
from routelake.schemas import LANDING


def trips(spark, rows):
    """Trips from (region, origin, destination, time), points as the numbers of grid cells."""
    def point(cell):
        return None if cell is None else f"POINT ({(cell + 0.5) / 64} 0)"

    return spark.createDataFrame([(region, point(a), point(b), at, "app", "f", dt.datetime(2024, 1, 2)) for region, a, b, at in rows], LANDING)


def test_scores_solve_the_network_at_once(spark):
    rng = random.Random(4)
    ends = [(rng.randrange(12), rng.randrange(16)) for _ in range(60)] + [(20, 21), (21, 20), (21, 20), (30, 30)]
    got = {r.x: (r.arrivals, r.score) for r in central_places(trips(spark, [("A", a, b, None) for a, b in ends] + [("A", 99, None, None)])).collect()}
    places = sorted({cell for pair in ends for cell in pair})
    moves = np.zeros((len(places), len(places)))
    for a, b in ends:
        moves[places.index(b), places.index(a)] += 1
    leaving, n = moves.sum(0), len(places)
    shares = np.where(leaving > 0, moves / np.maximum(leaving, 1), 1 / n)
    wanted = np.linalg.solve(np.eye(n) - 0.85 * shares, np.full(n, 0.15 / n))
    assert sorted(got) == places and [got[cell][0] for cell in places] == moves.sum(1).tolist()
    assert np.allclose([got[cell][1] for cell in places], wanted, rtol=1e-7) and (leaving == 0).any()
    assert central_places(trips(spark, [("A", 1, None, None)])).count() == 0


def test_guesses_follow_habits_and_never_look_ahead(spark):
    first = dt.date(2024, 3, 1)
    habit = {8: 5, 17: 6}  # from one stop, mornings lead to one place and evenings to another
    rows = [("A", 1, end, f"{first - dt.timedelta(days=day)} {hour:02}:00:00") for day in range(1, 60) for hour, end in habit.items()]
    rows += [("A", 1, 5, f"{first - dt.timedelta(days=day)} 12:{day % 60:02}:00") for day in range(1, 60)]
    later = [("A", 1, 7, f"{first} 08:00:00"), ("A", 1, 7, f"{first} 17:00:00"), ("A", 1, 7, f"{first} 23:59:59"), ("A", 2, 7, f"{first} 10:00:00"),
             ("B", 3, 7, f"{first} 10:00:00"), ("A", 1, 7, "noon"), ("A", None, 7, f"{first} 10:00:00")]
    got = {(r.region, r.datetime.hour): (r.dest_x, r.guess_x) for r in predict_destinations(trips(spark, rows + later), first).collect()}
    assert got == {("A", 8): (7, 5), ("A", 17): (7, 6), ("A", 23): (7, 5), ("A", 10): (7, 5), ("B", 10): (7, None)}
