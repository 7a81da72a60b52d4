"""Documents made up for the tests: copies, near copies, shared passages, and every odd case."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# chunk, bucket, key and size are names that the operators use themselves.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, chunk string, bucket int, key int, size string"


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("aeioubcdfgé") for _ in range(rng.randint(1, 7))) for _ in range(n)]


def texts() -> dict[int, str | None]:
    rng = random.Random(3)
    base, passage = prose(rng, 300), prose(rng, 60)
    near = base.copy()
    near[150] = "CHANGED"
    far = [w if i % 9 else "other" for i, w in enumerate(base)]
    shared = [prose(rng, 80) + passage + prose(rng, 40) for _ in range(4)]
    loop = prose(rng, 7) * 40
    return {
        0: None, 1: "", 2: " \t\n\r\x0b\x0c ", 3: "one", 4: "one two", 5: " ".join(base), 6: " ".join(base), 7: "\n".join(near), 8: " ".join(far),
        **{9 + i: " ".join(s) for i, s in enumerate(shared)}, 20: " ".join(loop), 21: "a" * 700, 22: "nul \x00 and \x85 and   and 😀 " * 9,
        23: " ".join(prose(rng, 60_000)), 24: " ".join(base).upper(), 25: "same line\n" * 40, 26: "one", 30: " ".join(passage[:20]), -5: " ".join(passage[5:40]),
    }


def documents(spark: SparkSession, rows: dict[int, str | None] | None = None) -> DataFrame:
    rows = texts() if rows is None else rows
    data = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", len(t or ""), "x", None, 1, "y") for i, t in rows.items()]
    return spark.createDataFrame(data, COLUMNS).repartition(5)


#: Stories made up for the tests, each over a kilobyte, in scripts of one, two and three bytes a letter.
PROSE = {
    "english": """The old ferry left the harbour before sunrise, carrying only a baker, two students and a crate of oranges. Nobody spoke
        until the lighthouse had vanished behind the fog. Then the baker opened her basket and handed round warm rolls, explaining that her
        brother on the far island refused to eat anything baked by strangers. One student laughed, the other wrote it down. Around noon the
        engine coughed twice and stopped. While the captain searched for a wrench, gulls settled along the railing and watched the fruit with
        great interest. By the time the motor ran again, half of the oranges were gone, the notebook was full, and everyone knew the name of
        the baker's first teacher. In the evening they tied up at a wooden pier. A tall man waited there with a lantern. He counted the rolls,
        sighed, and asked who had eaten his supper. The birds said nothing. Later, over soup, he admitted that mountain bread was not so bad
        either, provided that somebody else had carried the flour uphill through all that snow.
        Next morning the captain found three orange seeds in his cap and planted them behind the customs house.""",
    "russian": """Старый паром вышел из гавани до рассвета. На борту были только пекарь, два студента и ящик апельсинов. Никто не говорил,
        пока маяк не скрылся в тумане. Потом женщина открыла корзину и угостила всех тёплыми булочками: её брат на дальнем острове не ест
        чужого хлеба. Один студент засмеялся, другой записал эту историю. К полудню двигатель дважды кашлянул и замолчал. Пока капитан искал
        гаечный ключ, чайки расселись вдоль перил и внимательно разглядывали фрукты. Вечером судно причалило к деревянной пристани, где ждал
        высокий человек с фонарём. Он пересчитал булочки, вздохнул и спросил, кто съел его ужин. Птицы промолчали.""",
    "chinese": """春天来了，山坡上的雪慢慢融化，小溪又开始唱歌。老渔夫坐在河边，一面修补旧网，一面给孙女讲从前的故事：那时候村里没有电灯，晚上只能靠月光走路。
        有一年大水冲走了木桥，邻居们便用竹子搭起新的，三天三夜没有休息。女孩问他怕不怕，他笑着说，害怕的时候就想想热汤和母亲的声音。中午，邮差骑着自行车经过，
        带来一封从城里寄出的信。信上写道，儿子已经找到工作，秋天会回家过节，还要买一台收音机送给父亲。老人读了两遍，把信折好放进口袋，然后抬头看看天空。
        云很高，风从南方吹过来，田里的油菜花开得正黄。他决定明天早些起床，去集市卖掉几条鲤鱼，换些布料，为孩子做一件新衣服。傍晚时分，炊烟升起，狗在门口叫，
        全家围着桌子吃饭，谁也不提城市离这里究竟有多远。夜里下起小雨，屋檐滴水，猫躲进柴房，
        祖父点燃油灯，翻开旧地图，用铅笔轻轻画出火车经过的每座站台。""",
}
