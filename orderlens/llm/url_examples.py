"""Labelled URLs that teach the URL trees what unwanted pages look like. All of them are made up.

Wanted pages are articles, manuals, profiles and lists; unwanted ones are advertising, link farms, redirects,
session pages, searches with many filters and generated downloads.
"""

ALLOWED = """\
https://www.example.org/
http://example.com/about
https://news.example.com/2021/05/harbour-bridge-reopens
https://news.example.net/politics/2019/11/12/council-votes-on-budget
https://blog.example.org/how-to-prune-apple-trees
https://blog.example.com/en/1204/
https://blog.example.net/de/88213
http://m.example.com/fr/4071/
https://m.example.net/en/30912?page=2
https://docs.example.org/manual/3.2/install.html
https://docs.example.com/en/latest/tutorial/lists.html
https://wiki.example.org/wiki/Tidal_power
https://wiki.example.net/wiki/Battle_of_the_Marsh
https://forum.example.com/t/leaking-kitchen-tap/5512
https://forum.example.org/viewtopic?id=8123
https://www.example.net/recipes/lentil-soup
https://www.example.com/recipes/2204-plum-cake.html
http://library.example.org/catalogue/authors/h
https://museum.example.org/visit/opening-hours
https://school.example.net/timetable?class=7
https://www.example.com/en/products/garden-chair
https://shop.example.com/boots/size-guide
https://travel.example.com/es/lisbon/what-to-see
https://travel.example.net/trains/night-trains-2022
https://health.example.org/topics/asthma
https://health.example.org/de/themen/schlaf/71
https://science.example.net/articles/10442
https://science.example.com/2020/why-leaves-turn-red?ref=home
http://people.example.org/lee/papers.html
http://people.example.net/~okoro/lecture4.html
https://code.example.org/tools/parser/readme
https://code.example.com/tools/parser/issues/318
https://www.example.org/fr/7719.html
https://www.example.net/es/50284#top
https://town.example.org/waste/collection-days
https://town.example.net/en/3318?utm_source=feed
https://radio.example.com/programmes/morning?page=3&ref=menu
https://radio.example.org/en/61220/
https://garden.test/compost/basics
https://garden.test/tools/44
https://choir.example/concerts/spring
https://choir.example/members
http://chess.test/openings/dutch-defence
https://poems.example/autumn/3
https://weather.example.com/en/coast/tomorrow
https://weather.example.net/station/1180
https://law.example.org/acts/1998/tenancy/section-12
https://www.example.com/faq#returns
https://maps.example.org/walks/old-mill?lang=en
https://magazine.example.net/de/9005/
https://magazine.example.com/en/27741?page=2&ref=x
https://st-anne.example.org/parish/newsletter
https://rock-climbing.example.com/en/beginners
https://letters.example.org/en/15530?page=4&ref=x
"""

BLOCKED = """\
http://cheap-pills-4u-best-price-online.example.com/buy.php?id=88213&aff=2231&sub=771&clk=901223
http://win-big-casino-777-bonus.example.net/play/now?aff=99120&bonus=500&cid=18823&src=mail
http://free-loans-no-check-24h.invalid/apply?ref=110293&k=loan+fast&src=77&zone=4
http://ads.example.net/click?campaign=771203&banner=55120&zone=12&cb=1620391182736
http://ads.example.com/r/8f3a9c1e77b04d52/?u=http%3A%2F%2Fshop.invalid%2F%3Fid%3D99121&t=1612283991
http://track.example.com/redirect?to=aHR0cDovL3g5LmludmFsaWQ&sid=a81bb2209f&uid=7712093&ts=1599920012
http://track.invalid/c/91827364554637281920/p/7735519/o/2?x=18&y=204
https://downloads7.invalid/get/full-version-crack-keygen-2021-x64.exe?k=8812736
https://downloads22.invalid/file/9a7f3c55e0b14d77/setup_v2_91_007.zip?mirror=14&token=00af91be
http://a1b2c3d4e5f6.invalid/0x9f/77120/19/8812/index.php?q=1&r=2&s=3&t=4
http://x7k2q9v4.invalid/9918273/7712/33
http://q8w3z6.invalid/p/5509182736/771
http://9371-4482-1120.invalid/login/verify/account?session=7f9e12ab44c09d3388e1&step=2
http://secure-login-update-8841.invalid/bank/verify.php?acc=99120385&tok=d41d8cd98f
http://links.example.com/dir/a/b/c/d/e/f/g/page-99182.html?sort=9&order=1&view=3&p=1182
http://links.invalid/best/best-shoes/best-cheap-shoes/best-cheap-shoes-online/buy-best-cheap-shoes-online-7781
http://shop.example.com/search?q=&cat=12&min=0&max=99999&color=3&size=9&sort=price&view=grid&p=218
http://shop.example.org/filter?brand=18&brand=22&brand=31&size=8&size=9&color=1&color=4&sale=1&p=77
http://forum.example.org/login.php?sid=9f8e7d6c5b4a39281706f5e4d3c2b1a0&redirect=post&f=12&t=88123
http://forum.example.net/index.php?PHPSESSID=00ab12cd34ef56ab78cd90ef12ab34cd&action=print&topic=5512.0
http://calendar.example.com/view?y=2087&m=11&d=31&mode=week&offset=182736&tz=0
http://calendar.example.net/2091/12/30/week/52/day/364/hour/23?prev=1&next=1&print=1&all=1
http://adult-cams-live-18plus.invalid/room/7712893?aff=5512&tour=3
http://adult-xxx-videos-hd-0099.invalid/v/88127365/top10?from=1182&p=9
http://img.example.net/resize/1920x1080/q80/9f/3a/77/9f3a77b20c11e884.jpg?sig=7710ab3e99&exp=1630011223
http://cdn3.example.com/pixel/1x1.gif?e=view&u=88120391827&s=771203&r=0.8812736455&v=2.11.4
http://poker-bonus-code-2020-free-chips.invalid/?code=FREE500&aff=77102
http://replica-watches-outlet-70-off.invalid/rolex/9918/buy-now?cur=1&aff=3312
http://coin-doubler-1000x.invalid/invest?wallet=1a9f8e7d6c5b4a3928170&amount=0.05
http://get-followers-fast-10000.invalid/order?pack=7&qty=10000&user=1182
http://z0-a9-k8-m7.invalid/t/18/22/93/71/60/55
http://77120.invalid/8812/99213?id=18273645
http://tag.example.org/tags/a+b+c+d+e+f?format=xml&limit=1000&start=99000&dir=asc&key=771ab920
http://mail.example.com/unsubscribe?u=9f8b2c7710&id=55ab8120cc&e=8812ff09a1&c=771209
http://api.example.net/v2/items?ids=18273,99182,77120,55091,33817&fields=1&token=ab12cd34ef56&ts=1612290001
http://survey-prize-winner-8812.invalid/claim/?n=771203&ip=192.0.2.17&os=7&br=12
http://movie-stream-free-hd-1080p-2021.invalid/watch/99182736-full-movie-online-free?srv=4&ad=1
http://essay-writing-service-cheap-24-7.invalid/order/?pages=12&level=3&promo=SAVE20&aff=118
http://seo-backlinks-5000-pr9.invalid/buy/7710/?pack=gold&aff=2281
http://parked-domain-48812.invalid/?kw=insurance&kw2=mortgage&kw3=lawyer&fp=9918abfe771&yep=1
http://game-hack-unlimited-gems-2022.invalid/generator/step3?uid=88127365&gems=99999
http://www.example.com/print.php?sid=88127&mode=thread&order=0&thold=-1&hash=ab3391fe0077
http://www.example.net/cgi-bin/counter?df=8812.dat&dd=7&ft=3&md=6&srgb=00ff00&prgb=112233
http://jobs-from-home-5000-a-week.invalid/start?aff=7712&src=9918&c=33
http://easy-credit.example.com/en/4471
https://www.hot-singles.example.org/de/9203/
http://lucky-jackpot.example.net/fr/31877?page=2
https://m.diet-miracle.example.com/es/660.html
http://blog.brand-outlet.example.org/en/20415
http://x1.example.org/goto/https/7f2e9a/88120/%7Bclickid%7D?sub1=112&sub2=993&sub3=771&sub4=05
http://ringtones-free-mp3-00123.invalid/dl/7/71/718/7182/71828.mp3?s=99182
"""


def labelled_urls() -> list[tuple[str, str]]:
    """``url`` and ``verdict`` of every example."""
    return [(url, verdict) for verdict, urls in (("allow", ALLOWED), ("block", BLOCKED)) for url in urls.splitlines()]
